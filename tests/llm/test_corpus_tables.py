import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aeriform.llm import mixing, syncmers, warc


def test_archive_round_trip_with_record_magic_inside_payloads(spark, scratch):
    # Made-up payloads that imitate record boundaries and whole records.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = ["<p>é</p>", None, "", fake, f"a{fake}{fake}WARC/1.1\r\n", "<p>é</p>", "x" * 300_000, "WARC/1.1\r\n", "\r\n\r\n", fake, "tail\r\n\r\nWARC/1.1\r\n\r\n"]
    rows = [(i, f"http://x.example/{i} a", h, "kept") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, size string")
    warc.write_archive(pages.coalesce(2), f"{scratch}/archive")
    found = {r["page_id"]: r for r in warc.read_pages(spark, f"{scratch}/archive").collect()}
    first = {}
    assert set(found) == set(range(len(html)))
    for i, text in enumerate(html):
        data = (text or "").encode()
        leader = first.setdefault(data, i)
        row = found[i]
        assert row["payload_bytes"] == len(data)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if leader == i else ("revisit", leader))
        assert row["payload"] == (data.decode() if leader == i else None)


def test_archive_is_read_alike_in_small_splits(spark, scratch):
    pages = spark.range(300).selectExpr("id AS page_id", "'u' AS url", "repeat(concat('WARC/1.1\r\n', id), cast(id % 40 as int)) AS html")
    warc.write_archive(pages.coalesce(1), f"{scratch}/archive")
    whole = sorted(map(tuple, warc.read_pages(spark, f"{scratch}/archive").collect()), key=str)
    held = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert sorted(map(tuple, warc.read_pages(spark, f"{scratch}/archive").collect()), key=str) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", held)
    assert len(whole) == 300


def test_archive_keeps_negative_ids(spark, scratch):
    pages = spark.createDataFrame([(-7, "u", "same text"), (3, "u", "same text")], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch}/archive")
    found = {r["page_id"]: (r["record_type"], r["refers_to"]) for r in warc.read_pages(spark, f"{scratch}/archive").collect()}
    assert found == {-7: ("response", None), 3: ("revisit", -7)}


def test_archive_of_nothing(spark, scratch):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/archive")
    assert warc.read_pages(spark, f"{scratch}/archive").count() == 0


def test_targets_share_by_weight_under_the_cap():
    found = mixing.targets({"a": 10, "b": 1000, "c": 1000, None: 90}, weights=(5, 2, 1))
    assert found["a"] == 30 and sum(found.values()) == pytest.approx(2100)
    assert found[None] == 270 and found["b"] == pytest.approx(2 * found["c"])


def test_splitting_tree_deals_every_block_once():
    tree = mixing.SplittingTree([40, 7, 0, 111], 8, seed=3)
    quotas = Counter(tree.shard(s, b) for s, n in enumerate([40, 7, 0, 111]) for b in range(n))
    assert set(quotas) == set(range(8)) and max(quotas.values()) - min(quotas.values()) <= 3


def test_mixture_comes_near_its_targets(spark, docs):
    more = spark.range(3000).selectExpr("id + 100 AS doc_id", "repeat('w ', cast(5 + id % 23 as int)) AS text", "if(id % 3 = 0, 'hot', concat('s', id % 5)) AS source")
    table = docs.where("doc_id != 7").unionByName(more, allowMissingColumns=True)
    plan = mixing.plan_mixture(table)
    rows = plan.collect()
    assert len(rows) == table.count()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert len(r["shards"]) <= 3
        taken[r["source"]] += r["size"] * len(r["shards"])
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= max(0.01 * target[s], 6) for s in target)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.plan_mixture(table.repartition(5)).collect()), key=str)
    mixed = mixing.mix_documents(table)
    assert mixed.columns == [*table.columns, "_shard", "position"]
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({r["doc_id"]: len(r["shards"]) for r in rows if r["shards"]})


def test_larger_corpora_have_more_shards(spark):
    table = spark.range(2000).selectExpr("id AS doc_id", "repeat('w ', 50) AS text", "concat('s', id % 2) AS source")
    few, many = (mixing.draw_mixture(table, shard_words=words) for words in (100_000, 4_000))
    assert (few.shards, many.shards) == (16, 25)
    mixed = mixing.mix_documents(table, many).withColumn("part", F.spark_partition_id())
    parts = mixed.groupBy("part").agg(F.min("shard").alias("least"), F.max("shard").alias("most"), F.count("*").alias("n")).collect()
    assert len(parts) == 25 and all(r["least"] == r["most"] == r["part"] for r in parts)
    assert sum(r["n"] for r in parts) == pytest.approx(2000, abs=2)


def test_mixture_of_nothing(docs):
    assert mixing.mix_documents(docs.limit(0)).count() == 0
    assert mixing.plan_mixture(docs.limit(0)).count() == 0


def test_sizes_count_words_between_ascii_spaces(docs):
    found = {r["doc_id"]: (r["text"], r["n"]) for r in docs.select("doc_id", "text", mixing.text_size().alias("n")).collect()}
    assert all(n == len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text, n in found.values())


def test_anchors_do_not_depend_on_their_surroundings(spark):
    passage = " ".join(f"p{i * 7 % 90}" for i in range(60))
    starts = {1: "one two ", 2: "quite another start of it "}
    table = spark.createDataFrame([(1, f"{starts[1]}{passage} end"), (2, f"{starts[2]}{passage}")], "doc_id long, text string")
    found = {r["doc_id"]: {(x["at"] - len(starts[r["doc_id"]]), x["anchor"]) for x in r["found"]} for r in table.select("doc_id", syncmers.anchors(F.col("text")).alias("found")).collect()}
    inside = lambda d: {(at, a) for at, a in found[d] if 0 <= at <= len(passage) - syncmers.K}
    assert inside(1) == inside(2) and len(inside(1)) > 25


def test_fingerprints_of_long_texts_show_small_edits_and_shared_passages(spark):
    words = lambda name, n: [f"{name}{i * i % 99_991}" for i in range(n)]
    long, other = words("a", 20_000), words("b", 20_000)
    edited = long[:9000] + words("c", 100) + long[9100:]
    sharing = other[:5000] + long[3000:3200] + other[5000:]
    unspaced = "".join(words("d", 300))
    rows = [("edited", " ".join(long), " ".join(edited)), ("sharing", " ".join(long), " ".join(sharing)), ("apart", " ".join(long), " ".join(other))]
    rows += [("unspaced", unspaced, unspaced[:700] + "x" + unspaced[700:]), ("short", " ".join(long[:60]), " ".join(long[:30] + ["new"] + long[30:60])), ("grown", " ".join(long[:60]), " ".join(long[:120]))]
    table = spark.createDataFrame(rows, "name string, a string, b string").select("name", syncmers.anchors(F.col("a")).alias("a"), syncmers.anchors(F.col("b")).alias("b"))
    near = {r["name"]: r["near"] for r in table.select("name", syncmers.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert 0.98 < near["edited"] < 1 and 0 < near["sharing"] < 0.05 and near["apart"] == 0
    assert 0.7 < near["unspaced"] < 1 and 0.7 < near["short"] < 1 and 0 < near["grown"] < 1


def test_one_more_word_changes_no_fingerprint_much(spark):
    # Made-up words; each text is compared with itself and one word more, at many lengths.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(400)]
    rows = [(n, " ".join(words[:n]), " ".join(words[: n + 1])) for n in range(20, 400, 3)]
    table = spark.createDataFrame(rows, "n int, a string, b string").select("n", syncmers.anchors(F.col("a")).alias("a"), syncmers.anchors(F.col("b")).alias("b"))
    found = table.select("n", F.size("a").alias("before"), F.size("b").alias("after"), syncmers.likeness(F.col("a"), F.col("b")).alias("near")).collect()
    assert all(abs(r["before"] - r["after"]) <= 8 for r in found)
    assert all(r["near"] > 0.85 for r in found)


def test_packed_fingerprints_come_back_whole(spark):
    texts = ["", "   ", "short", "the quick brown fox jumps over the lazy dog " * 3, "".join(random.Random(3).choices("abcdefgh ", k=9000))]
    table = spark.createDataFrame([(t,) for t in texts], "text string").select(syncmers.anchors(F.col("text")).alias("own"))
    found = table.select("own", syncmers.unpacked(syncmers.packed(F.col("own"))).alias("back")).collect()
    assert [r["own"] for r in found] == [r["back"] for r in found]
    assert max(len(r["own"]) for r in found) > 10


def test_half_replaced_fingerprints(docs):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    order = sorted(texts, reverse=True)
    rows = {r["doc_id"]: r for r in syncmers.half_replaced(docs).withColumn("near", syncmers.likeness(F.col("own"), F.col("edited"))).collect()}
    assert set(rows) == set(texts)
    for i, d in enumerate(order):
        own, other = texts[d], texts[order[(i + 1) % len(order)]]
        half = len(own) // 2
        assert rows[d]["n_chars"] == len(own) and rows[d]["edited_text"] == own[: len(own) - half] + other[:half]
        assert 0 <= rows[d]["near"] <= 1
    assert rows[5]["own"] == rows[12]["own"] and 0.3 < rows[7]["near"] < 1
    assert syncmers.half_replaced(docs.limit(0)).count() == 0
