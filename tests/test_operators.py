"""Operator semantics on small frames built here, including odd rows."""

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeriform.functions import utc_month
from aeriform.operators import (
    JoinLimits,
    align_key,
    attach_devices,
    average_by,
    clean_readings,
    dedupe,
    drop_incomplete,
    format_measures,
    project_silver,
    union_batches,
    with_month,
)
from aeriform.schemas import READINGS
from tests.frames import assert_same_rows
from tests.plans import plan_text

UTC = dt.timezone.utc


def test_clean_removes_the_duplicate_adds_month_and_renames(spark):
    df = spark.createDataFrame([(1, "2021-01-01", "device1"), (1, "2021-01-01", "device1")], ["id", "timestamp", "device"])
    out = clean_readings(df)
    assert out.columns == ["id", "timestamp", "code", "month"]
    assert [tuple(r) for r in out.collect()] == [(1, "2021-01-01", "device1", 1)]


def test_join_on_code_with_id_on_both_sides(spark):
    devices = spark.createDataFrame([(1, "device1", "area1")], ["id", "code", "area"])
    readings = spark.createDataFrame(
        [(1, "device1", 400, 30, 22, 1)], ["id", "code", "CO2_level", "humidity", "temperature", "month"]
    )
    out = project_silver(attach_devices(readings, devices))
    assert [tuple(r) for r in out.collect()] == [("area1", 400, 30, 22, 1)]


def test_aggregate_formats_three_decimals(spark):
    df = spark.createDataFrame([("area1", 1, 400, 30, 22)], ["area", "month", "CO2_level", "humidity", "temperature"])
    means = average_by(df, ["area", "month"])
    out = format_measures(means, ["avg_CO2_level", "avg_humidity", "avg_temperature"])
    assert [tuple(r) for r in out.collect()] == [("area1", 1, "400.000", "30.000", "22.000")]


def _readings(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def test_dedupe_equates_null_nan_and_signed_zero(spark):
    t = dt.datetime(2022, 1, 1, 10, tzinfo=UTC)
    nan = float("nan")
    rows = [
        ("a", t, 1.0, nan, 0.0),
        ("a", t, 1.0, nan, -0.0),
        ("a", t, 1.0, nan, 0.0),
        (None, None, None, None, None),
        (None, None, None, None, None),
        ("a", t, 2.0, nan, 0.0),  # same device and time, other measure: kept
        ("A", t, 1.0, nan, 0.0),  # case counts
    ]
    once = dedupe(_readings(spark, rows))
    assert once.count() == 4
    assert dedupe(once).count() == 4


def test_month_is_utc_whatever_the_session_zone(spark):
    t = dt.datetime(2021, 5, 1, 1, 30, tzinfo=UTC)  # 2021-04-30T23:30:00-02:00
    df = _readings(spark, [("a", t, 1.0, 1.0, 1.0), ("b", None, 1.0, 1.0, 1.0)])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r.month for r in with_month(df).orderBy("device").collect()] == [5, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_month_of_malformed_text_is_null(spark):
    df = spark.createDataFrame([("2021-04-02",), ("nope",), (None,)], ["ts"])
    assert [r.m for r in df.select(utc_month(F.col("ts"), T.StringType()).alias("m")).collect()] == [4, None, None]


def test_average_skips_nulls_and_propagates_nan(spark):
    df = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 1, None), ("a", 1, 3.0), ("b", 1, None), ("c", None, float("nan")), ("c", None, 1.0)],
        "area string, month int, CO2_level float",
    )
    got = {(r.area, r.month): r.avg_CO2_level for r in average_by(df, ["area", "month"], ["CO2_level"]).collect()}
    assert got[("a", 1)] == 2.0 and got[("b", 1)] is None and math.isnan(got[("c", None)])


def test_drop_incomplete_keeps_nan_and_empty_text(spark):
    t = dt.datetime(2022, 1, 1, tzinfo=UTC)
    rows = [("", t, float("nan"), 1.0, 1.0), ("a", None, 1.0, 1.0, 1.0), ("a", t, 1.0, None, 1.0), (" ", t, 1.0, 1.0, 1.0)]
    assert drop_incomplete(_readings(spark, rows)).count() == 2


def test_align_key_keeps_position_and_ignores_missing(spark):
    df = spark.createDataFrame([("a", 1)], ["device", "x"])
    assert align_key(df).columns == ["code", "x"]
    assert align_key(df.withColumnRenamed("device", "other")).columns == ["other", "x"]


def test_union_keeps_duplicates_and_matches_by_name(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], ["n", "s"])
    b = spark.createDataFrame([("x", 1)], ["s", "n"])
    assert sorted(tuple(r) for r in union_batches(a, b).collect()) == [(1, "x")] * 3


def _join_inputs(spark):
    t = dt.datetime(2022, 3, 1, tzinfo=UTC)
    readings = spark.createDataFrame(
        [("HQ", t + dt.timedelta(minutes=i), float(i)) for i in range(400)]
        + [("d1", t, 1.0), ("d1", t, 1.0), ("d2", t, 2.0), ("zz", t, 3.0), (None, t, 4.0), (" d1", t, 5.0)],
        "code string, timestamp timestamp, CO2_level float",
    )
    devices = spark.createDataFrame(
        [("HQ", "North"), ("d1", "South"), ("d1", "East"), ("d2", None), (None, "West"), ("idle", "North")],
        "code string, area string",
    )
    return readings, devices


def test_salted_join_equals_broadcast_join(spark):
    readings, devices = _join_inputs(spark)
    small = attach_devices(readings, devices)
    shuffled = attach_devices(
        readings, devices, limits=JoinLimits(broadcast_rows=0, hot_share=0.2, sample_fraction=1.0, salt_buckets=7)
    )
    plan = plan_text(shuffled)
    assert "__salt" in plan and "BroadcastHashJoin" not in plan
    assert small.count() == 400 + 2 * 2 + 1
    assert_same_rows(shuffled.collect(), small.collect())


def test_hot_codes_are_found_and_salted(spark):
    from aeriform.operators.join import hot_keys

    readings, _ = _join_inputs(spark)
    assert hot_keys(readings, "code", JoinLimits(hot_share=0.5, sample_fraction=1.0)) == ["HQ"]


def test_area_label_variants(spark):
    from aeriform.operators.audit import area_label_variants

    devices = spark.createDataFrame(
        [("a", "t", "Residential", "c"), ("b", "t", "residential", "c"), ("c", "t", " Residential ", "c"),
         ("d", "t", "Residential", "c"), ("e", "t", "Commercial", "c"), ("f", "t", None, "c"), ("g", "t", "", "c")],
        "code string, type string, area string, customer string",
    )
    got = sorted(tuple(r) for r in area_label_variants(devices).collect())
    assert got == [("residential", " Residential ", 1), ("residential", "Residential", 2), ("residential", "residential", 1)]


def test_device_silence_gaps(spark):
    from aeriform.operators.audit import device_silence_gaps

    day = dt.datetime(2022, 1, 1, 12, tzinfo=UTC)
    rows = [("a", day + dt.timedelta(days=d), 1.0, 1.0, 1.0) for d in (0, 0, 1, 9, 20)]
    rows += [("b", day, 1.0, 1.0, 1.0), ("b", None, 1.0, 1.0, 1.0), (None, day + dt.timedelta(days=30), 1.0, 1.0, 1.0)]
    got = sorted(tuple(r) for r in device_silence_gaps(_readings(spark, rows)).collect())
    assert got == [("a", dt.date(2022, 1, 2), dt.date(2022, 1, 10), 7), ("a", dt.date(2022, 1, 10), dt.date(2022, 1, 21), 10),
                   ("b", dt.date(2022, 1, 1), None, 20)]


def test_area_month_coverage(spark):
    from aeriform.operators.audit import area_month_coverage

    devices = spark.createDataFrame(
        [("a", "t", "North", "c"), ("b", "t", "North", "c"), ("b", "t", "North", "c"), ("c", "t", None, "c"),
         (None, "t", "North", "c")],
        "code string, type string, area string, customer string",
    )
    april = [dt.datetime(2022, 4, 3, tzinfo=UTC), dt.datetime(2023, 4, 9, tzinfo=UTC)]
    rows = [("a", t, 1.0, 1.0, 1.0) for t in april] + [("c", april[0], 1.0, 1.0, 1.0), ("zz", april[0], 1.0, 1.0, 1.0)]
    got = sorted((tuple(r) for r in area_month_coverage(devices, _readings(spark, rows)).collect()), key=str)
    assert got == sorted([("North", 4, 2, 1, 0.5), (None, 4, 1, 1, 1.0)], key=str)
