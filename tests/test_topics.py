"""Topics of complaints: posts of one topic share more words than others do."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from postlens.operators import topics
from postlens.plans import brand, posts
from postlens.sources import tables


def _mean_similarity(words):
    """Mean over all pairs of different posts; ``words`` has one row of 0 and 1 per post."""
    norms = np.linalg.norm(words, axis=1, keepdims=True)
    unit = np.divide(words, norms, out=np.zeros_like(words), where=norms > 0)
    return np.square(unit.sum(axis=0)).sum() - np.square(unit).sum(), len(words) * (len(words) - 1)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_complaints_of_a_topic_are_alike(spark, data_root, name):
    folder = os.path.join(data_root, name)
    found = topics.complaints(tables.statuses(spark, folder), posts.load_lexicon(spark, folder)).collect()
    topic = {r.post_id: r.topic for r in brand.complaint_topics(spark, folder).collect()}
    assert topic.keys() == {r.post_id for r in found} and len(found) == len(topic)
    assert set(topic.values()) <= set(range(1, 11))
    index = {w: i for i, w in enumerate(sorted({w for r in found for w in r.words}))}
    held, groups = np.zeros((len(found), len(index))), defaultdict(list)
    for i, r in enumerate(found):
        held[i, [index[w] for w in r.words]] = 1
        groups[topic[r.post_id]].append(i)
    inside, pairs = np.sum([_mean_similarity(held[rows]) for rows in groups.values()], axis=0)
    everywhere, all_pairs = _mean_similarity(held)
    assert inside / pairs >= 1.5 * everywhere / all_pairs


def test_telling_words_and_posts_without_words(spark):
    # Made-up words: two subjects, one word common to both, and a post without any.
    rows = [(i, ["phone", "battery", f"b{i % 3}"]) for i in range(10)] + [(i, ["phone", "screen", f"s{i % 3}"]) for i in range(10, 20)] + [(99, [])]
    found = topics.sort_into_topics(spark.createDataFrame(rows, "post_id bigint, words array<string>"), 2)
    topic = {r.post_id: r.topic for r in found.collect()}
    assert topic[99] == 1 and {topic[i] for i in range(10)} != {topic[i] for i in range(10, 20)}
    assert len({topic[i] for i in range(10)}) == len({topic[i] for i in range(10, 20)}) == 1
    first = {r.topic: r.word for r in topics.telling_words(found).where("place = 1").collect()}
    assert first == {topic[0]: "battery", topic[10]: "screen"}
    assert topics.sort_into_topics(spark.createDataFrame([], "post_id bigint, words array<string>")).collect() == []
