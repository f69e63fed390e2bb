from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_packed_pieces_carry_the_tokens_of_every_row(spark, docs, tokenizer_json):
    table = docs.union(docs.where("doc_id IN (5, 7)"))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = Counter((r["doc_id"], *tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1) for r in table.collect())
    pieces = corpus_pipeline.packed_sequences(spark, table, "").collect()
    whole = {k: n for k, n in expected.items() if len(k) <= 4097}
    found = Counter((r["doc_id"], *np.frombuffer(r["ids"], "<u4").tolist()) for r in pieces if r["doc_id"] != 7)
    assert found == whole
    (long,) = (k for k in expected if k[0] == 7)
    cut = Counter((r["start"], r["ids"]) for r in pieces if r["doc_id"] == 7)
    assert set(cut.values()) == {2}
    assert [t for _, ids in sorted(cut) for t in np.frombuffer(ids, "<u4").tolist()] == list(long[1:])


def test_one_row_of_each_group_of_near_copies_stays(spark):
    text = {name: " ".join(f"{name}{i}" for i in range(40)) for name in "abcd"}
    rows = [(1, text["a"]), (1, text["a"]), (None, text["b"]), (None, text["b"]), (2, text["c"]), (3, text["c"] + " end"), (3, text["d"]), (None, text["a"])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(map(tuple, corpus_pipeline.without_near_copies(spark, table, "").collect()))
    assert found == Counter([(1, text["a"]), (None, text["b"]), (2, text["c"]), (3, text["d"])])
