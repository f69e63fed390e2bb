"""The trie of conversation prefixes against a plain one built from whole texts."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from aeriform.llm import prefix_trie


def plain(rows: list[tuple], also: list[int] = ()) -> list[tuple]:
    """Nodes over (conv_id, turn, role, text) rows, as the trie returns them."""
    turns = defaultdict(list, {c: [] for c in also})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(found, key=lambda t: t[:2])) for c, found in turns.items()}
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[paths[conv][:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves = sum(sums[c][0] for c in children[node]) or 1
        sums[node] = (leaves, saved + sum(sums[c][1] for c in children[node]))
    result = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        above = members[node[:-1]][0] if node else None
        result.append((len(node), convs[0], above, len(convs), len(children[node]), *sums[node], sha256(ends.encode()).hexdigest()))
    return sorted(result, key=lambda r: r[:2])


def found(frame, also=None) -> list[tuple]:
    return sorted(map(tuple, prefix_trie.prefix_trie(frame, also).collect()), key=lambda r: r[:2])


def turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


@pytest.mark.parametrize("container", [1, 7, 60, 100_000])
def test_matches_a_plain_trie_at_every_container_size(spark, monkeypatch, container):
    """Chat turns made up for this test: random words, many equal beginnings and one very common conversation."""
    monkeypatch.setattr(prefix_trie, "CONTAINER", container)
    pick = random.Random(container)
    rows = []
    for conv in range(120):
        for turn in range(pick.choice([1, 2, 3, 9])):
            rows.append((conv * 7 % 1000, turn, pick.choice(["user", "assistant"]), pick.choice(["yes", "no", "why not", "é"])))
    rows += [(5000 + conv, turn, "user", "the same") for conv in range(90) for turn in range(4)]
    assert found(turns(spark, rows)) == plain(rows)


def test_odd_rows(spark):
    """Made-up turns with nulls in every column, repeated numbers, and a long text."""
    rows = [
        (1, None, "user", "first of all"),
        (1, 2, None, None),
        (2, 0, "user", "first of all"),
        (2, 5, "", ""),
        (3, 1, "use", "rfirst of all"),
        (4, 1, "user", "word " * 50_000),
        (-6, 1, "user", "first of all"),
        (None, 1, "user", "nobody's"),
    ]
    frame = turns(spark, rows).withColumn("depth", F.lit("own")).withColumn("p", F.lit("own"))
    also = spark.createDataFrame([(9,), (1,), (None,)], "conv_id long")
    assert found(frame, also) == plain(rows, [9, 1])
    assert found(frame.limit(0)) == []
    repeated = turns(spark, [(1, 1, "user", "again")] * 3 + [(2, 1, "user", "again")])
    assert [r[:4] for r in found(repeated)] == [(0, 1, None, 2), (1, 1, 1, 2), (2, 1, 1, 1), (3, 1, 1, 1)]
