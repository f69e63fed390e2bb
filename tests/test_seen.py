"""The stored set of seen readings behind the upsert and the continuous jobs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from aeriform.operators.join import fits_in_broadcast
from aeriform.plans.seen import first_seen, read_seen
from aeriform.schemas import READINGS

UTC = dt.timezone.utc
T1 = dt.datetime(2022, 1, 31, 23, 30, tzinfo=UTC)
NAN = float("nan")


def test_first_seen_across_batches(spark, scratch):
    store = os.path.join(scratch, "seen")
    one = spark.createDataFrame(
        [("a", T1, 1.0, NAN, 0.0), ("a", T1, 1.0, NAN, 0.0), (None, None, None, None, None), ("b", T1, 2.0, 2.0, 2.0)],
        READINGS,
    )
    assert first_seen(spark, one, store, "001").count() == 3
    # Resends of every reading (NaN, -0.0 and all-null included) plus one new reading.
    two = spark.createDataFrame(
        [("a", T1, 1.0, NAN, -0.0), (None, None, None, None, None), ("b", T1, 2.0, 2.0, 2.0), ("b", T1, 3.0, 2.0, 2.0)],
        READINGS,
    )
    fresh = first_seen(spark, two, store, "002").collect()
    assert [tuple(r) for r in fresh] == [("b", T1.replace(tzinfo=None), 3.0, 2.0, 2.0)]
    # Replaying a batch rewrites the same rows.
    assert first_seen(spark, two, store, "002").count() == 1
    assert read_seen(spark, store).count() == 4
    assert sorted({r.ts_month for r in read_seen(spark, store).collect()}) == ["2022-01", "none"]


def test_a_batch_of_resends_only_adds_nothing_and_the_next_one_loads(spark, scratch):
    store = os.path.join(scratch, "seen")
    one = spark.createDataFrame([("a", T1, 1.0, 1.0, 1.0)], READINGS)
    assert first_seen(spark, one, store, "001").count() == 1
    assert first_seen(spark, one, store, "002").count() == 0
    assert first_seen(spark, one.limit(0), store, "003").count() == 0
    assert first_seen(spark, one.withColumn("device", F.lit("b")), store, "004").count() == 1


def test_broadcast_bound_counts_rows_and_bytes(spark):
    df = spark.createDataFrame([("x" * 100, 1)] * 10, "code string, n int")
    assert fits_in_broadcast(df, 10, 10_000)
    assert not fits_in_broadcast(df, 9, 10_000)
    assert not fits_in_broadcast(df, 10, 500)
