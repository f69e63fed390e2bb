"""A stored set of distinct readings, to recognise readings seen in earlier deliveries.

Deliveries are applied one batch at a time.  Each batch's distinct readings
that no earlier batch stored are written below the store as
``batch=<id>/ts_month=<yyyy-MM>/``, so the store holds every distinct
reading once, in the batch that first brought it.

The check against earlier batches reads only the ``ts_month`` folders of
the months the batch's timestamps fall in: a reading resent months later
still finds its first copy, while the cost of a batch grows with the months
it touches, not with all history.  Batch ids must sort in the order batches
are applied.  Re-running a batch id overwrites that batch's folder with the
same rows, so a batch that failed half-way can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeriform.functions.calendar import utc_date
from aeriform.operators.clean import dedupe, drop_delivery_columns
from aeriform.schemas import READING_KEY, READINGS
from aeriform.sources.tables import write_table
from aeriform.storage import path_exists

STORE_SCHEMA = T.StructType(
    READINGS.fields + [T.StructField("batch", T.StringType()), T.StructField("ts_month", T.StringType())]
)


def ts_month(ts: Column) -> Column:
    """UTC calendar month of an instant as ``yyyy-MM``; ``none`` without a timestamp."""
    return F.coalesce(F.date_format(utc_date(ts), "yyyy-MM"), F.lit("none"))


def read_seen(spark: SparkSession, store: str) -> DataFrame:
    """Every stored reading with the batch that first brought it."""
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def first_seen(spark: SparkSession, batch: DataFrame, store: str, batch_id: str) -> DataFrame:
    """Store the batch's readings that no earlier batch stored, and return them.

    Readings compare over device, timestamp and the three measures; null
    equals null, NaN equals NaN and 0.0 equals -0.0.  The batch is
    deduplicated with a map-side partial aggregate first, so copies of one
    reading, however many, never gather in one task.
    """
    store = store.rstrip("/")
    candidates = dedupe(drop_delivery_columns(batch).select(*READING_KEY)).withColumn(
        "ts_month", ts_month(F.col("timestamp"))
    )
    fresh = candidates
    if path_exists(spark, store):
        # Months are read from the batch's timestamp column alone; one value
        # per calendar month, so the list stays small.
        months = [r[0] for r in batch.select(ts_month(F.col("timestamp"))).distinct().collect()]
        earlier = (
            read_seen(spark, store)
            .where((F.col("batch") < F.lit(batch_id)) & F.col("ts_month").isin(months))
            .select(*READING_KEY, "ts_month")
        )
        same = [candidates[c].eqNullSafe(earlier[c]) for c in ("ts_month", *READING_KEY)]
        cond = same[0]
        for c in same[1:]:
            cond = cond & c
        # The earlier readings grow with history, so no broadcast is forced:
        # adaptive execution picks the strategy from the measured size of
        # the shuffled sides.
        fresh = candidates.join(earlier, cond, "left_anti")
    target = f"{store}/batch={batch_id}"
    # Rows leave the dedupe (and anti-join) shuffle in partitions sized by
    # adaptive execution; each task writes at most one file per month the
    # batch touches, so no further shuffle is spent on the layout.
    write_table(fresh, target, partition_by=("ts_month",), rebalance=False)
    # A batch that brings nothing new leaves no file to take a schema from.
    return spark.read.schema(READINGS).parquet(target).select(*READING_KEY)
