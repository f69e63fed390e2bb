import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from aeriform.llm import packing, tokenstore


def expected_ids(tokenizer_json, docs):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
    return {d: [*tokenizer.encode(texts[d], add_special_tokens=False).ids, 1] for d in sorted(texts)}


def test_token_store_returns_every_document(spark, docs, tokenizer_json, scratch):
    tokenstore.write_tokens(docs, f"{scratch}/store", tokenizer_json, end_id=1)
    expected, start = expected_ids(tokenizer_json, docs), 0
    rows = sorted(tokenstore.read_tokens(spark, f"{scratch}/store").collect())
    assert [r["doc_id"] for r in rows] == list(expected)
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (ids, row["start"], row["n_tokens"]) == (expected[row["doc_id"]], start, len(ids))
        start += len(ids)
    assert tokenstore.read_document(spark, f"{scratch}/store", 21).tolist() == expected[21]
    assert tokenstore.read_document(spark, f"{scratch}/store", 4) is None


def test_token_store_refuses_another_dictionary():
    block = tokenstore.pack_block(b"x" * 32, 2, [(1, 0, b"")])
    with pytest.raises(ValueError):
        tokenstore.Block(block, b"")


def test_packing_keeps_every_token_without_gaps(docs, tokenizer_json):
    packed = packing.pack_documents(docs, tokenizer_json, 1, size=100, keep_ids=True)
    found, places = defaultdict(list), defaultdict(list)
    for r in sorted(packed.collect()):
        assert r["start"] == len(found[r["doc_id"]]) and r["ids_crc32"] == zlib.crc32(r["ids"])
        found[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert found == expected_ids(tokenizer_json, docs)
    for pieces in places.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 100
    joined = {r["sequence_id"]: len(r["ids"]) // 4 for r in packing.sequences(packed).collect()}
    assert joined == {s: sum(n for _, n in p) for s, p in places.items()}


def fewest(lengths, size):
    """The fewest sequences, by trying every place for each piece."""
    best = len(lengths)

    def place(left, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not left:
            best = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= left[0] and rooms[k] not in rooms[:k]:
                place(left[1:], [*rooms[:k], rooms[k] - left[0], *rooms[k + 1 :]])
        place(left[1:], [*rooms, size - left[0]])

    place(sorted(lengths, reverse=True), [])
    return best


@pytest.mark.parametrize("seed", range(12))
def test_plan_is_the_best_possible(seed):
    lengths = np.random.default_rng(seed).integers(10, 60, 11).tolist()
    plan = packing.plan_sequences(Counter(lengths), 100)
    assert Counter({}) + sum((Counter({k: n * s.times for k, n in Counter(s.lengths).items()}) for s in plan), Counter()) == Counter(lengths)
    assert all(sum(s.lengths) <= 100 for s in plan)
    assert sum(s.times for s in plan) == fewest(lengths, 100)


def test_empty_table(spark, docs, tokenizer_json, scratch):
    none = docs.limit(0)
    tokenstore.write_tokens(none, f"{scratch}/store", tokenizer_json, end_id=1)
    assert tokenstore.read_tokens(spark, f"{scratch}/store").count() == 0
    assert packing.pack_documents(none, tokenizer_json, 1).count() == 0
