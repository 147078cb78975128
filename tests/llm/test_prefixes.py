"""The prefix tree against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from postlens.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _tree(conversations: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        return [node] + [n for child in children[node] for n in below(child)]

    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                     sum(not children[n] for n in below(node)), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below(node) if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _found(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


@pytest.mark.parametrize("cells,busy", [(1 << 26, 1e-4), (1 << 26, 0.2), (64, 0.01)])
def test_tree_matches_plain_version(spark, monkeypatch, cells, busy):
    """Also with a sketch far too small, which proves next to nothing."""
    monkeypatch.setattr(prefixes, "BUSY_SHARE", busy)
    monkeypatch.setattr(prefixes, "MOST_CELLS", cells)
    rng = random.Random(2)
    # Chat turns made up for the test; the first is nearly always the same.
    talks = {c: [("user", "hëllo")] * (rng.random() < 0.9) + [(rng.choice(["user", "bot"]), rng.choice(["ja", "no", "well then"])) for _ in range(rng.choice([0, 1, 2, 3, 9]))]
             for c in rng.sample(range(-50, 1000), 300)}
    rows = [(c, i, *turn, "x") for c, turns in talks.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert _found(prefixes.prefix_tree(spark.createDataFrame(rows, SCHEMA), ids)) == _tree(talks)


def test_odd_turns(spark):
    # Made-up turns: null numbers come first, null roles and texts are empty, rows without a conversation are left out.
    rows = [(1, 5, "a", "x", None), (1, None, None, None, None), (2, None, "", "", None), (None, 1, "a", "x", None), (3, 1, "a", "y", None), (3, 1, "a", "y", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert _found(prefixes.prefix_tree(turns)) == _tree({1: [("", ""), ("a", "x")], 2: [("", "")], 3: [("a", "y")] * 2})
    assert prefixes.prefix_tree(turns.limit(0)).count() == 0
    assert _found(prefixes.prefix_tree(turns.limit(0), turns.where("conv_id = 3"))) == _tree({3: []})
