"""Mergeable gold totals, upserted one delivery batch at a time.

Gold stores rounded means, which cannot be merged.  This store keeps counts
and sums per area and month instead, so each new batch of readings is added
without recomputing from all history, and ``sum_X / n_X`` gives gold's
mean.  A reading resent in a later batch must not count twice, so the store
also keeps every distinct reading it has counted.

Layout below the store folder::

    seen/batch=<id>/ts_month=<yyyy-MM>/   readings first counted by that batch
    totals/batch=<id>/                    the whole totals table after that batch

A batch is committed once its totals snapshot exists.  Applying a
committed batch again does nothing; a batch that failed half-way rewrites
its own ``seen`` folder and snapshot, so a retry gives the same result.
Older snapshots are kept, which also makes every earlier state readable.
The totals table has one row per area and month, so a snapshot stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeriform.operators.aggregate import average_columns, averages_from_totals, format_measures
from aeriform.operators.silver import totals_by
from aeriform.plans.seen import first_seen
from aeriform.schemas import GOLD, TOTALS_MEASURES
from aeriform.sources.tables import read_table, write_table
from aeriform.storage import list_names, path_exists

KEYS = ("area", "month")
TOTALS = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("silver_rows", T.LongType()),
        *TOTALS_MEASURES,
    ]
)
_VALUE_COLUMNS = [f.name for f in TOTALS.fields if f.name not in KEYS]


def committed(spark: SparkSession, table: str, batch_id: str) -> bool:
    """Whether the snapshot of ``table`` after a batch is complete."""
    return path_exists(spark, f"{table}/batch={batch_id}/_SUCCESS")


def latest(spark: SparkSession, table: str) -> str | None:
    """The newest batch with a complete snapshot."""
    names = sorted((n.split("=", 1)[1] for n in list_names(spark, table) if n.startswith("batch=")), reverse=True)
    return next((n for n in names if committed(spark, table, n)), None)


def is_new(spark: SparkSession, table: str, batch_id: str) -> bool:
    """Whether a batch is still to be applied; one that comes before an applied batch is an error."""
    if committed(spark, table, batch_id):
        return False
    last = latest(spark, table)
    if last is not None and batch_id < last:
        raise ValueError(f"batch {batch_id!r} comes before {last!r}, which is already counted")
    return True


def _snapshot(spark: SparkSession, store: str, batch_id: str | None) -> DataFrame:
    if batch_id is None:
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(f"{store}/totals/batch={batch_id}").select(*TOTALS.fieldNames())


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """The totals table after the last committed batch (empty before the first)."""
    store = store.rstrip("/")
    return _snapshot(spark, store, latest(spark, f"{store}/totals"))


def upsert_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: str,
    devices: DataFrame,
    store: str,
) -> DataFrame:
    """Add one batch of readings to the stored totals and return the new totals.

    Batch ids must sort in the order batches are applied (such as
    ``2023-04``).  Readings equal to one counted by an earlier batch (same
    device, timestamp and measures; null equals null, NaN equals NaN, 0.0
    equals -0.0) add nothing; see :mod:`aeriform.plans.seen`.  A new batch
    that sorts before one already counted is an error.
    """
    store = store.rstrip("/")
    if not is_new(spark, f"{store}/totals", batch_id):
        return read_totals(spark, store)
    added = first_seen(spark, batch, f"{store}/seen", batch_id)
    delta = totals_by(added, devices, ("area",), distinct=True).withColumnRenamed("rows", "silver_rows")
    previous = read_totals(spark, store)
    merged = _merge(previous, delta.select(*TOTALS.fieldNames()))
    write_table(merged, f"{store}/totals/batch={batch_id}")
    return read_totals(spark, store)


def refresh_gold(
    spark: SparkSession, batch: DataFrame, batch_id: str, devices: DataFrame, store: str, gold_path: str
) -> DataFrame:
    """Add one batch to the totals and rewrite gold, the text report, from them.

    Costs one delivery and a table of one row per area and month: neither
    silver nor earlier deliveries' readings of other months are read.  After
    a stop, apply the same batch again.
    """
    totals = upsert_batch(spark, batch, batch_id, devices, store)
    gold = format_measures(averages_from_totals(totals, KEYS), average_columns())
    write_table(gold, gold_path)
    return read_table(spark, gold_path, GOLD)


def _merge(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Add two totals tables group by group; a group in either one is kept."""
    both = previous.unionByName(delta)
    return both.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in _VALUE_COLUMNS]).select(*TOTALS.fieldNames())


__all__ = ["KEYS", "TOTALS", "read_totals", "refresh_gold", "upsert_batch"]
