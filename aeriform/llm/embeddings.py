"""Near-duplicate vectors through a pivot-permutation index.

Reference points (pivots) are drawn from the vectors.  Each vector is
described by its nearest pivots; an inverted list holds the vectors near a
pivot.  Vectors that share enough pivots are candidates, and a link is a
candidate pair whose cosine, in double precision, reaches the threshold.

Long lists are cut into blocks and every two blocks of a list meet in a task
of their own, so no task grows with the largest group.  A task returns how
many links each vector has and one link into each group that it found,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeriform.llm.common import stored
from aeriform.llm.components import components

#: Pivots that describe a vector, and how many of them candidates share at least.
NEAREST, SHARED = 8, 2
#: The most pivots, whatever the number of vectors: what a vector is compared with to place it.
MOST_PIVOTS = 4096
BLOCK = 1024


def matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    if not len(vectors):
        return np.zeros((0, 0))
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)  # lengths of very large or small vectors stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def link_block(table: pa.Table, threshold: float) -> pa.Table:
    """Links of one pivot's list between two blocks, or within one.

    A pair that shares several pivots belongs to the first of them, so it
    counts once.
    """
    pivot, low, high = (table[c][0].as_py() for c in ("pivot", "low", "high"))
    ids, copies, block = (table[c].to_numpy() for c in ("vec", "copies", "block"))
    unit = matrix(table["vector"].combine_chunks())
    near = np.sort(table["near"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1), axis=1)
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    a, b = np.nonzero(unit[left] @ unit[right].T >= threshold)
    a, b = left[a], right[b]
    if low == high:
        a, b = a[ids[a] < ids[b]], b[ids[a] < ids[b]]
    kept = np.zeros(len(a), bool)
    for i in range(0, len(a), 1 << 16):
        part = slice(i, i + (1 << 16))
        common = (near[a[part], :, None] == near[b[part], None, :]).any(axis=2)
        first = np.where(common, near[a[part]], np.iinfo(near.dtype).max).min(axis=1)
        kept[part] = (common.sum(axis=1) >= SHARED) & (first == pivot)
    a, b = a[kept], b[kept]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root = ids.copy()
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        if (least == root).all():
            break
        root = least
    out = np.flatnonzero(links)
    return pa.table({"vec": ids[out], "n": links[out].astype(np.int64), "root": root[out]})


def draw_pivots(vectors: DataFrame, n: int, seed: int = 3) -> np.ndarray:
    """About twice the square root of ``n`` of the vectors, at most ``MOST_PIVOTS``."""
    wanted = min(MOST_PIVOTS, max(NEAREST, 2 * isqrt(n)))
    rows = vectors.select("vec", "vector").orderBy(F.xxhash64(F.lit(seed), "vec"), "vec").limit(wanted).collect()
    return matrix(pa.array([r["vector"] for r in rows], pa.list_(pa.float64())))


def linked_classes(usable: DataFrame, threshold: float) -> DataFrame:
    """The distinct vectors (``same``) of one length: their smallest id (``first``), links (``n``) and ``component``."""
    classes = stored(usable.groupBy("vector").agg(F.min("vec").alias("vec"), F.count(F.lit(1)).alias("copies")), "vectors")
    total = classes.count()
    pivots = draw_pivots(classes, total)
    nearest = min(NEAREST, len(pivots))

    @F.arrow_udf("array<int>")
    def near(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.zeros((0, nearest), np.int32)
            if len(batch):
                found = np.argpartition(-(matrix(batch) @ pivots.T), nearest - 1, axis=1)[:, :nearest].astype(np.int32)
            yield pa.array(list(found), pa.list_(pa.int32()))

    placed = stored(classes.withColumn("near", near("vector")), "placed")
    listed = placed.select("*", F.explode("near").alias("pivot"))
    blocks = listed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    met = listed.join(F.broadcast(blocks), "pivot").withColumn("block", F.pmod(F.xxhash64("vec"), "blocks"))
    met = met.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    met = met.select("pivot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "vec", "copies", "vector", "near")
    links = met.groupBy("pivot", "low", "high").applyInArrow(lambda t: link_block(t, threshold), "vec long, n long, root long")
    links = stored(links, "links")
    counted = links.groupBy("vec").agg(F.sum("n").alias("n"))
    group = components(links.select(F.col("vec").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "vec")

    found = stored(classes.join(counted, "vec", "left").join(group, "vec", "left"), "classes")
    return found.select(F.col("vector").alias("same"), F.col("vec").alias("first"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), "component")


def near_vectors(table: DataFrame, threshold: float = 0.9, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each vector: ``vec_id``, ``n_links`` and ``component_id``.

    ``n_links`` counts the other vectors with a cosine of ``threshold`` or
    more, ``component_id`` is the smallest id reachable by links.  Vectors
    that are null, zero or hold null or non-finite components link with
    nothing, and vectors of different lengths not with each other.  Equal
    vectors are compared as one.
    """
    rows = table.select(F.col(vec_id).alias("vec"), F.col(vector).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vec").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))
    lengths = [r["length"] for r in usable.select(F.size("vector").alias("length")).distinct().orderBy("length").collect()]
    parts = [linked_classes(usable.where(F.size("vector") == n), threshold) for n in lengths or [0]]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    sound = F.when(~bad & F.exists("vector", lambda x: x != 0), F.col("vector"))
    joined = rows.withColumn("vector", sound).join(found, F.col("vector") == F.col("same"), "left")
    component = F.when(F.col("first").isNull(), F.col("vec")).otherwise(F.coalesce("component", "first"))
    return joined.select(F.col("vec").alias("vec_id"), F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"))
