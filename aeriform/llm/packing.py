"""Packing documents into as few fixed-length training sequences as possible.

Only how many pieces there are of each length matters for the plan, so the
whole corpus is planned from a table with one row for each length up to the
sequence length, however many documents there are.

The plan is bin completion by branch and bound: the largest piece left opens
a sequence, the undominated ways to fill the rest are tried from the least
waste up, each repeated as often as the pieces last, and a branch is left
when its waste can't beat the best plan so far.  The first plan to beat is
best-fit decreasing.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from operator import neg
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeriform.llm.common import stored, text_or_empty
from aeriform.llm.tokens import encoder

#: Search steps for one filling and for the whole plan; beyond them the best found so far stands.
FILL_STEPS, PLAN_STEPS = 2_000, 60_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


class Sequences(NamedTuple):
    """``times`` equal sequences, each holding pieces of the given lengths."""

    times: int
    lengths: tuple[int, ...]


def best_fit(counts: dict[int, int], size: int) -> list[Sequences]:
    """Best-fit decreasing on the table of lengths: each sequence takes the largest piece that fits, again and again."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while (present := np.flatnonzero(left)).size:
        room, lengths = size, []
        taken = np.zeros_like(left)
        while (k := np.searchsorted(present, room, "right")) > 0:
            length = int(present[k - 1])
            fits = min(room // length, int(left[length] - taken[length]))
            if not fits:
                present = np.delete(present, k - 1)
                continue
            taken[length] += fits
            lengths += [length] * fits
            room -= length * fits
        used = np.flatnonzero(taken)
        times = int((left[used] // taken[used]).min())
        left -= times * taken
        plan.append(Sequences(times, tuple(lengths)))
    return plan


def fillings(counts: dict[int, int], lengths: list[int], room: int) -> list[tuple[int, tuple[int, ...]]]:
    """(waste, lengths) of undominated ways to fill ``room``, least waste first.

    A filling is dominated when a piece that is left would still fit, since
    adding it never costs a sequence.  ``lengths`` are descending.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    least, steps = room + 1, 0

    def extend(at: int, room: int, chosen: tuple[int, ...]) -> None:
        nonlocal least, steps
        steps += 1
        maximal = True
        for k in range(max(at, bisect_left(lengths, -room, key=neg)), len(lengths)):
            length = lengths[k]
            most = min(room // length, counts[length])
            maximal = maximal and not most
            for times in range(most, 0, -1):
                extend(k + 1, room - times * length, chosen + (length,) * times)
                if least == 0 or steps > FILL_STEPS:
                    return
        if maximal and room <= least:
            least = room
            found.append((room, chosen))

    extend(0, room, ())
    return sorted(found, key=lambda f: f[0])[:4]


def plan_sequences(counts: dict[int, int], size: int) -> list[Sequences]:
    """Sequences of at most ``size`` for ``counts[length]`` pieces of each length, as few as the search finds."""
    best = best_fit(counts, size)
    fewest = sum(s.times for s in best)
    bound = -(-sum(length * n for length, n in counts.items()) // size)
    spare = fewest * size - sum(length * n for length, n in counts.items())
    steps = 0
    # Depth first; a node is what is left, the waste so far and the sequences that led there.
    stack = [({k: n for k, n in counts.items() if n}, 0, None)]
    while stack and fewest > bound and steps < PLAN_STEPS:
        left, waste, made = stack.pop()
        steps += 1
        if waste > spare - size:
            continue
        if not left:
            chain = []
            while made:
                made, last = made
                chain.append(last)
            if (n := sum(s.times for s in chain)) < fewest:
                best, fewest = chain, n
                spare = n * size - sum(length * c for length, c in counts.items())
            continue
        lengths = sorted(left, reverse=True)
        largest = lengths[0]
        rest = left | {largest: left[largest] - 1}
        branches = fillings(rest, lengths, size - largest)
        for lost, chosen in reversed(branches):
            used = {k: (largest, *chosen).count(k) for k in {largest, *chosen}}
            times = min(left[k] // n for k, n in used.items())
            after = {k: n for k, m in left.items() if (n := m - times * used.get(k, 0))}
            stack.append((after, waste + times * lost, (made, Sequences(times, (largest, *chosen)))))
    return best


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int, size: int, doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Every document's tokens with ``end_id``, cut only where they exceed ``size``.

    One row for each piece; ``ids`` is a zstandard frame of little-endian
    unsigned 32-bit integers, or null unless ``keep_ids``.  Null texts count
    as empty.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = zstandard.ZstdCompressor()
        for batch in batches:
            rows = []
            names = batch.column(0).to_pylist()
            for doc, tokens in zip(names, encoder(tokenizer_json).encode(batch.column(1).to_pylist()), strict=True):
                tokens = np.append(tokens, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(tokens), size)):
                    data = tokens[start : start + size].tobytes()
                    rows.append((doc, piece, start, len(data) // 4, zlib.crc32(data), frames.compress(data) if keep_ids else None))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE_SCHEMA, strict=True)], schema=PIECE_SCHEMA)

    return docs.select(F.col(doc_id).cast("long"), text_or_empty(text)).mapInArrow(pieces, PIECES)


PIECE_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())]
)


def number_within_length(pieces: DataFrame, rows_each: int = 50_000) -> DataFrame:
    """Adds ``rank``: each piece's number, from 0, among those of its length.

    A length may be that of a third of all pieces, so pieces are numbered in
    groups of about ``rows_each`` and the groups' sizes added up.
    """
    groups = max(1, -(-pieces.count() // rows_each))
    key = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    keyed = pieces.withColumn("part", key)
    sizes = keyed.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = keyed.withColumn("rank", F.row_number().over(within) - 1)
    return numbered.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before")


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens; offsets leave no gap."""
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    spans: dict[int, list[tuple[int, int, int]]] = {length: [] for length in counts}
    used = dict.fromkeys(counts, 0)
    first = 0
    for times, lengths in plan_sequences(counts, size):
        offset = 0
        for length in lengths:
            spans[length].append((used[length], first, offset))
            used[length] += times
            offset += length
        first += times
    # For each length: ranks from the first number on go to sequences from the second on, at an offset.
    table = {length: np.array(rows, np.int64).T for length, rows in spans.items()}

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        sequence, offset = np.zeros((2, len(ranks)), np.int64)
        for value in np.unique(lengths):
            at = np.flatnonzero(lengths == value)
            starts, firsts, offsets = table[int(value)]
            k = np.searchsorted(starts, ranks[at], "right") - 1
            sequence[at], offset[at] = firsts[k] + ranks[at] - starts[k], offsets[k]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    placed = number_within_length(pieces).withColumn("place", place("length", "rank"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


@F.arrow_udf(T.BinaryType())
def unpacked(frames: pa.Array) -> pa.Array:
    """The bytes that zstandard frames hold."""
    reader = zstandard.ZstdDecompressor()
    return pa.array([None if f is None else reader.decompress(f) for f in frames.to_pylist()], pa.binary())


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, size: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack whole documents; one row for each piece with its place.

    With ``keep_ids`` each piece has its tokens, little-endian unsigned
    32-bit integers.  Places are found without them; a stored number of each
    piece then brings both together, so tokens are shuffled once, compressed.
    """
    pieces = stored(cut_documents(docs, tokenizer_json, end_id, size, keep_ids=keep_ids).withColumn("number", F.monotonically_increasing_id()), "pieces")
    placed = pack(pieces.drop("ids"), size)
    if keep_ids:
        placed = placed.join(pieces.select("number", "ids"), "number").withColumn("ids", unpacked("ids"))
    else:
        placed = placed.withColumn("ids", F.lit(None).cast("binary"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """Packed pieces with their ids joined into training sequences: ``sequence_id`` and ``ids`` (binary)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "").alias("ids")).withColumn("ids", F.unhex("ids"))
