"""Attaching catalogue attributes to readings by device code.

The catalogue is far smaller than the readings, but it grows with the fleet,
so it is broadcast only after its size has been measured.  Beyond the bound
both sides are shuffled on the code.  One gateway device can send a large
share of all readings; its rows would all land in one task, so the codes
that carry such a share are salted: their readings spread over several
sub-keys and their catalogue rows are copied to each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class JoinLimits:
    """Bounds that decide how the catalogue join is executed."""

    #: Largest catalogue side, in rows and in text bytes, that is broadcast.
    broadcast_rows: int = 1_000_000
    broadcast_bytes: int = 32 * 1024 * 1024
    #: A code is hot when it carries at least this share of the readings.
    hot_share: float = 0.01
    #: Share of readings sampled to find hot codes (rows are never dropped).
    sample_fraction: float = 0.01
    #: Number of sub-keys a hot code's readings are spread over.
    salt_buckets: int = 64


DEFAULT_LIMITS = JoinLimits()


def fits_in_broadcast(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` of data.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap for a
    catalogue far beyond the bound.
    """
    widths = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        if isinstance(f.dataType, T.StringType)
        else F.lit(8)
        for f in df.schema.fields
    ]
    row_bytes = sum(widths[1:], widths[0]) if widths else F.lit(0)
    n, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    return n <= max_rows and size <= max_bytes


def hot_keys(df: DataFrame, key: str, limits: JoinLimits = DEFAULT_LIMITS) -> list:
    """Codes that carry at least ``hot_share`` of ``df``'s rows, found on a sample.

    At most ``1 / hot_share`` codes can qualify, so the list returned to the
    driver has a fixed bound.  Sampling only finds the codes; every row
    still takes part in the join.
    """
    sample = df.select(key).where(F.col(key).isNotNull()).sample(False, limits.sample_fraction, seed=17)
    counts = sample.groupBy(key).count()
    total = sample.count()
    if total == 0:
        return []
    bound = int(1 / limits.hot_share) + 1
    rows = (
        counts.where(F.col("count") >= F.lit(total * limits.hot_share))
        .orderBy(F.desc("count"))
        .limit(bound)
        .collect()
    )
    return [r[key] for r in rows]


def join_checked(
    left: DataFrame,
    right: DataFrame,
    on,
    how: str = "inner",
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Join with ``right`` broadcast only when its measured size is within the bounds.

    Beyond them the join is planned as a sort-merge join on the keys, where
    adaptive execution splits a skewed key's partitions, instead of relying
    on a size estimate from file statistics.
    """
    if fits_in_broadcast(right, limits.broadcast_rows, limits.broadcast_bytes):
        return left.join(F.broadcast(right), on, how)
    return left.join(right.hint("merge"), on, how)


def attach_devices(
    readings: DataFrame,
    devices: DataFrame,
    attributes: Sequence[str] = ("area",),
    *,
    reading_key: str = "code",
    device_key: str = "code",
    how: str = "inner",
    limits: JoinLimits = DEFAULT_LIMITS,
    hot: Sequence | Callable[[], Sequence] | None = None,
) -> DataFrame:
    """Pair each reading with every catalogue row whose code equals its key.

    Codes compare exactly (case and spaces count) and null never matches.  A
    code listed n times gives n rows per reading; with ``how='inner'``
    unmatched readings and devices vanish.  The result has the readings'
    columns followed by ``attributes`` of the catalogue; other catalogue
    columns are pruned before the join, so a column present on both sides
    (such as an id) causes no ambiguity.

    ``hot`` names codes known to carry a large share of readings, or is a
    function returning them, called only when the catalogue is too large to
    broadcast.  When it is None they are found on a sample of ``readings``.
    """
    side = devices.where(F.col(device_key).isNotNull()).select(
        F.col(device_key).alias("__code"), *[F.col(a) for a in attributes]
    )
    key = F.col(reading_key)
    if fits_in_broadcast(side, limits.broadcast_rows, limits.broadcast_bytes):
        joined = readings.join(F.broadcast(side), key == F.col("__code"), how)
        return joined.drop("__code")

    if callable(hot):
        hot = hot()
    hot = list(hot) if hot is not None else hot_keys(readings, reading_key, limits)
    if not hot:
        return readings.join(side.hint("merge"), key == F.col("__code"), how).drop("__code")

    n = limits.salt_buckets
    is_hot = key.isin(hot)
    # The salt is a hash of the row itself, so a recomputed task after an
    # executor loss assigns every row to the same sub-key again.
    row_hash = F.xxhash64(*[F.col(c) for c in readings.columns])
    salted = readings.withColumn("__salt", F.when(is_hot, F.pmod(row_hash, F.lit(n))).otherwise(F.lit(0)))
    copies = side.withColumn(
        "__salt",
        F.explode(F.when(F.col("__code").isin(hot), F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))),
    )
    cond = (key == F.col("__code")) & (F.col("__salt") == F.col("__salt_r"))
    joined = salted.withColumnRenamed("__salt", "__salt_r").join(copies.hint("merge"), cond, how)
    return joined.drop("__code", "__salt", "__salt_r")
