"""Weekly brand switches against a plain version over the producer's posts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from postlens.functions import text
from postlens.operators import authors, statuses
from postlens.sources.schemas import STATUS


def _switches(copies):
    """``copies``: (id, created_at, text, user, brand) of in-scope statuses."""
    posts = {}
    for post, created, words, user, brand in copies:
        order = (created, words, user is None, user or 0, brand)
        posts[post] = min(posts.get(post, order), order)
    weeks = defaultdict(Counter)
    for created, _, missing, user, brand in posts.values():
        if not missing:
            weeks[user, created.date() - timedelta(days=created.weekday())][brand] += 1
    last, rows = {}, []
    for (user, week), counts in sorted(weeks.items()):
        (brand, n), *others = counts.most_common()
        if others and others[0][1] == n:
            continue
        if user in last and last[user][1] != brand:
            rows.append((user, week, brand, counts.total(), *last[user]))
        last[user] = (week, brand, counts.total())
    return sorted(rows)


def test_undecided_weeks_are_passed_over(spark):
    # Made-up posts: apple, a tied week, an empty week, then samsung, and apple again on a Sunday night.
    days = [(4, "iphone"), (5, "iphone"), (11, "iphone"), (12, "samsung"), (25, "samsung"), (31, "samsung")]
    rows = [(i, datetime(2024, 3, d, 23, 59), "en", f"my {w}", None, (7, "a", 1), None, None) for i, (d, w) in enumerate(days)]
    rows += [(99, datetime(2024, 4, 1), "en", "my iphone", None, (7, "a", 1), None, None), (98, datetime(2024, 4, 1), "en", "my samsung", None, (None, "b", 1), None, None)]
    found = [tuple(r) for r in authors.brand_switches(spark.createDataFrame(rows, STATUS)).orderBy("week").collect()]
    day = lambda m, d: datetime(2024, m, d).date()
    assert found == [(7, day(3, 25), "samsung", 2, day(3, 4), "apple", 2), (7, day(4, 1), "apple", 1, day(3, 25), "samsung", 2)]
