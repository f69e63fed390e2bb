"""Near-duplicate documents by BagMinHash signatures over word shingles.

A document is the bag of its shingles of five words; two documents are near
copies when their bags overlap by 0.8 or more (weighted Jaccard: the sum of
the smaller counts over that of the larger ones).

1. Documents with equal texts form one class and go on as its smallest id.
2. Each class gets a BagMinHash signature.  A shingle's count is cut into
   ranges (0, 1], (1, 2], (2, 4], ...; each range is a Poisson process whose
   points carry a time, a height and a register, and those below the count
   enter the signature.  Equal registers of two signatures are then as
   frequent as their bags overlap.  Only points early enough to matter are
   made, so a signature costs little more than reading the text.
3. Signatures are cut into bands.  Classes that share a band are compared
   with the smallest id among them, and those of a band that this leaves in
   different groups with each other after that, in blocks that return only
   pairs.  A pair whose signatures agree in too few registers is dropped; the
   others are compared exactly, on the bags.
4. Links make groups, and the smallest id of each is kept.

Null texts count as empty.  Texts without a word form one class; those of
fewer than five words have one shingle, which is all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeriform.llm.common import runs_of, stored, text_or_empty
from aeriform.llm.components import components

WORDS, SIMILARITY = 5, 0.8
#: 25 bands of 5 registers find a pair of similarity 0.8 but for 5 in 100,000.
BANDS, ROWS = 25, 5
#: Registers of 125 that near copies share at least: at a similarity of 0.8 all but 1 in 100,000 pairs do.
AGREE = 80
#: The same for the longer signatures of classes in crowded bands, which tell similarities apart more finely.
FINE, AGREE_FINE = 1024, 765
SPLIT_CHARS = 1_000_000
#: Classes of a band that one task compares with as many others.
BLOCK = 1024

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def stream(number: int) -> np.uint64:
    """What sets a numbered stream of random values apart from others."""
    return np.uint64(number * 0x9E3779B97F4A7C15 % (1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every bit of the result depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1 << 17)
def word_hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))


def shingle_bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of all texts: the text's number, the shingle's hash and its count, in ascending order."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    hashes = np.fromiter((word_hash(w) for words in split for w in words), np.uint64, sizes.sum())
    ends = np.cumsum(sizes)
    shingles = np.maximum(sizes - WORDS + 1, np.minimum(sizes, 1))
    owner = np.repeat(np.arange(len(texts)), shingles)
    at = np.repeat(ends - sizes - np.cumsum(shingles) + shingles, shingles) + np.arange(shingles.sum())
    value = np.zeros(len(at), np.uint64)
    for k in range(WORDS):  # a text that is shorter than a shingle ends it early
        inside = at + k < ends[owner]
        word = np.where(inside, hashes[np.minimum(at + k, len(hashes) - 1)] if len(hashes) else 0, np.uint64(k))
        value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + word + np.uint64(1))
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])])[: len(owner)])
    return owner[first], value[first], np.diff(np.append(first, len(owner)))


def signatures(owner: np.ndarray, shingle: np.ndarray, count: np.ndarray, n: int, registers: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures (n, registers) of the bags; a register holds its earliest point's hash.

    A point's time is measured against a horizon by which a bag of that
    size has very likely filled all registers; bags that haven't are read
    again with twice the horizon.
    """
    result = np.zeros((n, registers), np.uint64)
    total = np.bincount(owner, count, n)
    horizon = (np.log(registers) + 4) * registers / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        rows = np.flatnonzero(todo[owner])
        times, holders, slots, marks = [], [], [], []
        low, width = 0, 1
        while len(rows):
            # The points of the range (low, low + width] of each shingle, one after another.
            seed = mixed(shingle[rows] ^ stream(low + 1))
            time, live, turn = np.zeros(len(rows)), np.arange(len(rows)), 0
            while len(live):
                turn += 1
                draw = mixed(seed[live] + stream(turn))
                time[live] -= np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / width
                live_now = time[live] <= horizon[owner[rows[live]]]
                live, draw = live[live_now], draw[live_now]
                other = mixed(draw + np.uint64(0xA0761D6478BD642F))
                height = low + np.ceil(((other >> np.uint64(32)).astype(np.float64) + 0.5) / 2.0**32 * width)
                under = height <= count[rows[live]]
                times.append(time[live[under]])
                holders.append(owner[rows[live[under]]])
                slots.append((other[under] & np.uint64(0xFFFFFFFF)).astype(np.int64) * registers >> 32)
                marks.append(draw[under])
            low, width = low + width, max(1, low + width)
            rows = rows[count[rows] > low]
        time, holder, slot, mark = map(np.concatenate, (times, holders, slots, marks))
        cell = holder * registers + slot
        order = np.lexsort((time, cell))
        cells, first = np.unique(cell[order], return_index=True)
        filled = np.bincount(cells // registers, minlength=n) == registers
        done = filled[cells // registers]
        result.reshape(-1)[cells[done]] = mark[order][first[done]]
        todo &= ~filled
        horizon = horizon * 2
    return result


def sketches(texts: list[str]) -> tuple[list[list[int]], list[bytes]]:
    """A 64-bit key for each band of each text's signature, and a byte of each register; nothing for a text without words."""
    keys: list[list[int]] = []
    marks: list[bytes] = []
    for a, b in runs_of(texts, SPLIT_CHARS):
        owner, shingle, count = shingle_bags(texts[a:b])
        signature = signatures(owner, shingle, count, b - a).reshape(b - a, BANDS, ROWS)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (b - a, BANDS))
        for r in range(ROWS):
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, r])
        present = np.bincount(owner, minlength=b - a) > 0
        keys += [row if there else [] for row, there in zip(key.view(np.int64).tolist(), present, strict=True)]
        marks += [row.tobytes() for row in signature.reshape(b - a, -1).astype(np.uint8)]
    return keys, marks


@F.arrow_udf(T.StructType([T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("marks", T.BinaryType())]))
def sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        keys, marks = sketches(batch.to_pylist())
        yield pa.StructArray.from_arrays([pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary())], ["bands", "marks"])


@F.arrow_udf(T.BinaryType())
def fine_sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A byte of each register of each text's longer signature."""
    for batch in texts:
        found, every = [], batch.to_pylist()
        for a, b in runs_of(every, SPLIT_CHARS):
            found += [row.tobytes() for row in signatures(*shingle_bags(every[a:b]), b - a, FINE).astype(np.uint8)]
        yield pa.array(found, pa.binary())


def registers(marks: pa.Array, n: int = BANDS * ROWS) -> np.ndarray:
    return np.frombuffer(b"".join(marks.to_pylist()), np.uint8).reshape(-1, n)


@F.arrow_udf(T.IntegerType())
def agreeing(left: pa.Array, right: pa.Array) -> pa.Array:
    """Registers in which two signatures agree."""
    return pa.array((registers(left) == registers(right)).sum(axis=1), pa.int32())


def meet_blocks(table: pa.Table) -> pa.Table:
    """Pairs of different groups, within a band's two blocks, whose signatures agree in enough registers."""
    table = table.sort_by([("band", "ascending"), ("low", "ascending"), ("high", "ascending")])
    band, low, high, block, ids, group = (table[c].to_numpy() for c in ("band", "low", "high", "block", "id", "group"))
    marks, fine = registers(table["marks"]), registers(table["fine"], FINE)
    cuts = np.flatnonzero((np.diff(band) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
    pairs = [np.zeros((0, 3), np.int64)]
    for rows in np.split(np.arange(len(ids)), cuts):
        left, right = rows[block[rows] == low[rows[0]]], rows[block[rows] == high[rows[0]]]
        same = np.zeros((len(left), len(right)), np.uint8)
        for a, b in zip(marks[left].T, marks[right].T):
            same += a[:, None] == b
        i, j = np.nonzero((same >= AGREE) & (group[left][:, None] != group[right]))
        for k in range(0, len(i), 1 << 14):
            x, y = left[i[k : k + (1 << 14)]], right[j[k : k + (1 << 14)]]
            agree = (fine[x] == fine[y]).sum(axis=1)
            near = agree >= AGREE_FINE
            x, y = ids[x[near]], ids[y[near]]
            pairs.append(np.stack([np.minimum(x, y), np.maximum(x, y), agree[near]], axis=1))
    found = np.unique(np.concatenate(pairs), axis=0)
    return pa.table({"a": found[:, 0], "b": found[:, 1], "agree": found[:, 2]})


def pairs_between_groups(placed: DataFrame) -> DataFrame:
    """Likely near copies among ids that share a band and lie in different groups.

    ``placed`` has ``band``, ``id``, ``group``, ``marks`` and ``fine``.  Small bands
    share tasks; a large one is cut into blocks, every two of which meet in a
    task of their own.
    """
    sizes = placed.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    cut = placed.join(sizes, "band").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    cut = cut.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    cut = cut.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    shards = max(1, placed.count() // BLOCK)
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("band"), F.lit(shards))).otherwise(F.xxhash64("band", "low", "high"))
    met = cut.withColumn("task", task).groupBy("task").applyInArrow(meet_blocks, "a long, b long, agree long")
    return met.distinct()


def overlap(left: list[str], right: list[str]) -> np.ndarray:
    """Exact overlap of the bags of each pair of texts."""
    n = len(left)
    owner, shingle, count = shingle_bags(left + right)
    pair, side = owner % n, owner >= n
    order = np.lexsort((shingle, pair))
    pair, shingle, count, side = pair[order], shingle[order], count[order], side[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
    shared = np.bincount(pair[both], np.minimum(count[both], count[both + 1]), n)
    return shared / np.maximum(np.bincount(pair, count, n) - shared, 1)


@F.arrow_udf(T.DoubleType())
def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    a, b = left.to_pylist(), right.to_pylist()
    found = [overlap(a[i:j], b[i:j]) for i, j in runs_of(a, SPLIT_CHARS)]
    return pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())


def likely(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose signatures agree in enough registers."""
    with_a = pairs.join(marks.select(F.col("id").alias("a"), F.col("marks").alias("marks_a")), "a")
    with_both = with_a.join(marks.select(F.col("id").alias("b"), F.col("marks").alias("marks_b")), "b")
    return with_both.where(agreeing("marks_a", "marks_b") >= AGREE).select("a", "b")


def links_between(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose texts are near copies."""
    wanted = stored(pairs, "pairs")
    ids = wanted.select(F.col("a").alias("id")).union(wanted.select("b")).distinct()
    own = stored(texts.join(ids, "id", "left_semi"), "texts")
    with_a = wanted.join(own.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(own.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return stored(with_both.where(similarity("text_a", "text_b") >= SIMILARITY).select("a", "b"), "near")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``doc_id`` and ``class_id``, the smallest id among its near copies and itself.

    Rows of a null id have a null class and take no part.
    """
    named = docs.select(F.col(doc_id).cast("long").alias("id"), text_or_empty(text).alias("text"))
    # Texts without a word are one class, whatever white space they hold.
    words = F.sha2(F.when(F.col("text").rlike(r"\S"), F.col("text")).otherwise(""), 256)
    member = stored(named.select("id", words.alias("words")), "members")
    first = stored(member.where("id IS NOT NULL").groupBy("words").agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("n")), "classes")
    texts = named.join(first.select(F.col("class").alias("id")), "id", "left_semi")

    signed = stored(texts.select("id", sketch("text").alias("sketch")).select("id", "sketch.*"), "signatures")
    marks = signed.select("id", "marks")
    buckets = signed.select("id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    buckets = stored(buckets.join(stored(shared, "shared"), "band"), "buckets")
    to_least = buckets.where("id != least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
    links = links_between(likely(to_least, marks), texts)
    group = components(links)

    # What shares a band but is in another group still has to meet every member of it.
    placed = buckets.join(group, "id", "left").select("id", "band", F.coalesce("component", "id").alias("group"))
    placed = stored(placed, "placed")
    split = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    open_ = stored(placed.join(stored(split.select("band"), "split"), "band"), "open")
    crowded = texts.join(open_.select("id").distinct(), "id", "left_semi").select("id", fine_sketch("text").alias("fine"))
    open_ = stored(open_.join(marks, "id").join(stored(crowded, "fine"), "id"), "crowded")
    rest = stored(pairs_between_groups(open_).join(to_least, ["a", "b"], "left_anti"), "rest")

    # Each id's likeliest partner first: in a large group, that joins most of those whom the rest would compare.
    ends = rest.select("a", "b", "agree", F.explode(F.array("a", "b")).alias("end"))
    best = ends.groupBy("end").agg(F.max(F.struct("agree", "a", "b")).alias("pair")).select("pair.a", "pair.b").distinct()
    links = links.union(links_between(best, texts))
    group = components(links)
    at = lambda end: group.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}"))
    apart = rest.join(at("a"), "a", "left").join(at("b"), "b", "left").where(~F.coalesce("of_a", "a").eqNullSafe(F.coalesce("of_b", "b")))
    more = links_between(apart.select("a", "b").join(best, ["a", "b"], "left_anti"), texts)
    final = components(links.union(more)).withColumnsRenamed({"id": "class", "component": "class_id"})

    classes = member.join(first.select("words", "class"), "words", "left")
    found = classes.join(final, "class", "left")
    return found.select(F.col("id").alias("doc_id"), F.when(F.col("id").isNotNull(), F.coalesce("class_id", "class")).alias("class_id"))
