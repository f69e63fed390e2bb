"""Mixing sources to target weights with a splitting tree.

A mixture takes each source's documents in whole passes and, where a target
falls between two passes, part of them once more.  What a source gives is
dealt in blocks: a random permutation of its documents, cut into blocks.
The output shards form the leaves of a binary tree; each inner node splits
the blocks of all sources between its halves by a multivariate
hypergeometric draw, so that every shard gets a random but exact quota and
no block is drawn twice in a pass.  Within a shard, documents are shuffled
by a random position.

All draws depend on ``seed`` and the data alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeriform.llm.common import fresh_name, stored, text_or_empty

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Words in a shard, about 300 MB of text, and the fewest shards.
SHARD_WORDS, FEWEST_SHARDS = 50_000_000, 16


def text_size(text: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> dict[str | None, float]:
    """Words that the mixture takes from each source.

    Sources in code point order, null last, have the ``weights`` in turn
    and share the total of all sizes.  None gives more than ``most`` times
    its size; what that leaves over is shared by weight among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, result, open_ = float(sum(sizes.values())), {}, set(names)
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * each > most * sizes[s]}
        for s in full or open_:
            result[s] = float(most * sizes[s]) if full else weight[s] * each
        left -= sum(result[s] for s in full)
        open_ -= full or open_
    return result


class SplittingTree:
    """Deals ``blocks[s]`` blocks of each source s among ``shards`` leaves."""

    def __init__(self, blocks: Sequence[int], shards: int, seed: int):
        self.blocks, self.shards, self.seed = np.array(blocks, np.int64), shards, seed

    @lru_cache(maxsize=1 << 16)
    def left(self, first: int, shards: int, held: tuple[int, ...]) -> tuple[int, ...]:
        """Blocks of each source that go to the first half of the shards from ``first`` on."""
        draw = np.random.default_rng([self.seed, first, shards])
        share = round(sum(held) * (shards // 2) / shards)
        return tuple(int(x) for x in draw.multivariate_hypergeometric(held, share, method="marginals"))

    @lru_cache(maxsize=1 << 20)
    def shard(self, source: int, block: int) -> int:
        """The shard that draws the source's block of this number in permuted order."""
        first, shards, held = 0, self.shards, tuple(int(x) for x in self.blocks)
        while shards > 1:
            left = self.left(first, shards, held)
            half = shards // 2
            if block < left[source]:
                shards, held = half, left
            else:
                block -= left[source]
                first, shards, held = first + half, shards - half, tuple(h - x for h, x in zip(held, left, strict=True))
        return first


def fill(block: pd.DataFrame) -> pd.DataFrame:
    """Documents of one block that together come nearest to the ``room`` left, largest first."""
    block = block.sort_values(["size", "order"], ascending=[False, True])
    room, taken = float(block["room"].iloc[0]), []
    for size in block["size"]:
        taken.append(0 < size <= room)
        room -= size * taken[-1]
    spare = [k for k, t in enumerate(taken) if not t and 0 < block["size"].iloc[k] < 2 * room]
    if spare:
        taken[spare[-1]] = True
    return block.loc[taken, ["number", "order"]]


class Mixture(NamedTuple):
    """A drawn mixture: small tables that tell for any document how often it is taken and into which shards."""

    sizes: DataFrame  # doc_id, source, order, size of every document
    sources: DataFrame  # one row each: name, number, source_size, target, blocks
    blocks: DataFrame  # number, block, shards of its documents, shards of the chosen ones
    chosen: DataFrame  # number, order of the documents chosen from each source's last block
    shards: int
    seed: int

    def deal(self, docs: DataFrame, source: str, order: str) -> DataFrame:
        """``docs`` with their source's columns and ``shards``, one entry for each time that they are taken.

        There are as many sources as weights to set, and each has about the
        square root of its documents in blocks and as many in its last block,
        so all three tables are broadcast and the documents stay in place.
        """
        found = docs.join(F.broadcast(self.sources), F.col(source).eqNullSafe(F.col("name"))).withColumn("block", F.pmod(order, "blocks"))
        chosen = self.chosen.select("number", F.col("order").alias(order), F.lit(True).alias("chosen"))
        found = found.join(F.broadcast(self.blocks), ["number", "block"]).join(F.broadcast(chosen), ["number", order], "left")
        return found.withColumn("shards", F.when(F.col("chosen"), F.col("with_chosen")).otherwise(F.col("dealt")))


def draw_mixture(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: int = 3,
    shard_words: int = SHARD_WORDS,
    seed: int = 17,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> Mixture:
    """Draw a mixture of all documents, in shards of about ``shard_words`` words.

    A null source is one of its own; a document without words is taken as
    often as its block.  Blocks hold about the square root of a source's
    documents.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), place_in_source(doc_id, text, seed).alias("order"), text_size(text).alias("size"))
    sized = stored(sized, "sizes")
    found = {r["source"]: r for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()}
    goal = targets({s: r["size"] for s, r in found.items()}, weights, most)
    shards = max(FEWEST_SHARDS, ceil(sum(goal.values()) / shard_words))
    names = sorted(found, key=lambda s: (s is None, s or ""))
    rows, passes, blocks = [], [], []
    for k, s in enumerate(names):
        size = found[s]["size"]
        passes.append(int(goal[s] // size) if size else 0)
        blocks.append(isqrt(found[s]["n"]))
        rows.append((s, k, size, goal[s], blocks[k], goal[s] - passes[k] * size))
    sources = spark.createDataFrame(rows, "name string, number int, source_size long, target double, blocks long, lack double")
    dealt = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).withColumn("block", F.pmod("order", "blocks"))

    # One more pass takes whole blocks up to the one in which the target is met.
    by_block = stored(dealt.groupBy("number", "block", "lack").agg(F.sum("size").alias("n")), "blocks")
    before = F.sum("n").over(Window.partitionBy("number").orderBy("block")) - F.col("n")
    met = by_block.withColumn("room", F.col("lack") - before).where((F.col("room") > 0) & (F.col("room") <= F.col("n")))
    last = {r["number"]: (r["block"], r["room"]) for r in met.collect()}
    cuts = spark.createDataFrame([(k, *v) for k, v in last.items()], "number int, block long, room double")
    partly = dealt.select("number", "block", "order", "size").join(F.broadcast(cuts), ["number", "block"])
    # Repeated rows share their place, so they are taken together.
    partly = partly.groupBy("number", "order").agg(F.sum("size").alias("size"), F.first("room").alias("room"))
    chosen = stored(partly.groupBy("number").applyInPandas(fill, "number int, order long").distinct(), "chosen")

    trees = []
    for p in range(most + 1):
        drawn = [n if p < passes[k] else last[k][0] + 1 if p == passes[k] and k in last else 0 for k, n in enumerate(blocks)]
        trees.append(SplittingTree(drawn, shards, seed + p))

    @F.pandas_udf("array<int>")
    def into(number: pd.Series, block: pd.Series, chosen: pd.Series) -> pd.Series:
        result = []
        for k, b, extra in zip(number, block, chosen, strict=True):
            more = k in last and (b < last[k][0] or b == last[k][0] and extra)
            result.append([trees[p].shard(k, b) for p in range(passes[k] + more)])
        return pd.Series(result)

    dealt_blocks = by_block.select("number", "block", into("number", "block", F.lit(False)).alias("dealt"), into("number", "block", F.lit(True)).alias("with_chosen"))
    return Mixture(sized, sources.drop("lack"), stored(dealt_blocks, "dealt"), chosen, shards, seed)


def plan_mixture(docs: DataFrame, **options) -> DataFrame:
    """How often the mixture takes each document, and into which shards; options are those of :func:`draw_mixture`.

    Returns ``doc_id``, ``source``, ``order`` (the document's place in its
    source's permutation), ``size`` (words), ``source_size``, ``target``
    (its source's, in words) and ``shards``, one entry for each time that
    the document is taken.
    """
    return planned(draw_mixture(docs, **options))


def planned(mixture: Mixture) -> DataFrame:
    """The plan of a drawn mixture, as :func:`plan_mixture` returns it."""
    return mixture.deal(mixture.sizes, "source", "order").select("doc_id", "source", "order", "size", "source_size", "target", "shards")


def place_in_source(doc_id: str, text: str, seed: int) -> Column:
    """A random number that depends on the document, not on where its row is stored."""
    return F.xxhash64(F.lit(seed), F.col(doc_id).cast("string"), text_or_empty(text))


def mix_documents(docs: DataFrame, mixture: Mixture | None = None, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixture itself: ``docs`` with each row once for every time it is taken, shuffled within its shard.

    Adds ``shard`` and ``position``, the random place by which a shard is
    sorted.  Each shard is one partition.  ``mixture`` is one that was drawn
    from the same documents; by default it is drawn here.
    """
    mixture = mixture or draw_mixture(docs, doc_id=doc_id, source=source, text=text)
    shard, position = fresh_name(docs, "shard"), fresh_name(docs, "position")
    # All columns travel in one, so that none can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source).alias("source"), place_in_source(doc_id, text, mixture.seed).alias("order"))
    taken = mixture.deal(rows, "source", "order").select("row", "order", F.posexplode("shards").alias("turn", "shard"))
    taken = taken.select("row", "shard", F.xxhash64("order", "turn").alias("position"))
    shuffled = taken.repartitionById(mixture.shards, F.col("shard")).sortWithinPartitions("position")
    return shuffled.select("row.*", F.col("shard").alias(shard), F.col("position").alias(position))
