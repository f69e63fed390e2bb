"""Landing clearance, catalogue updates and version comparison on small rows made up for the tests."""

import os
from pathlib import Path

import pytest
from aeriform.plans.version_diff import differing_dates, version_diff, write_readings_version
from aeriform.schemas import READINGS_LANDED
from aeriform.sources.tables import write_table
from tests.frames import assert_same_rows


def unlink(files) -> None:
    for file in files:
        Path(file["path"].removeprefix("file:")).unlink(missing_ok=True)


def left(landing: str) -> list[str]:
    return sorted(p.name for p in Path(landing).rglob("*.json"))


def test_an_overwrite_leaves_no_old_partition(spark, scratch):
    table, mode = os.path.join(scratch, "table"), "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(mode, "dynamic")
    try:
        for area in ("North", "South"):
            write_table(spark.createDataFrame([(1, area)], "n int, area string"), table, ("area",))
    finally:
        spark.conf.unset(mode)
    assert spark.read.parquet(table).collect() == [(1, "South")]


def test_version_diff_counts_repeats(spark, scratch):
    import datetime as dt

    nan, day, later = float("nan"), dt.date(2023, 3, 1), dt.date(2023, 3, 2)
    row = lambda device, value, received: (device, None, value, None, None, received)
    same = [row("s", 1.0, day), row("s", 1.0, day), row(None, nan, day), row("z", -0.0, day)]
    old = [*same, row("x", 1.0, later), row("x", 1.0, later), row("gone", 2.0, later), row("n", 1.0, None)]
    new = [*same[:3], row("z", 0.0, day), row("x", 1.0, later), row("X", 1.0, later), row("n", 1.0, None), row("n", 1.0, None)]
    table = os.path.join(scratch, "readings")
    a, b = (write_readings_version(spark.createDataFrame(rows, READINGS_LANDED).repartition(3), table) for rows in (old, new))
    assert set(differing_dates(spark, table, a, b)) == {later, None}
    expected = [(*row("x", 1.0, later), 2, 1), (*row("gone", 2.0, later), 1, 0), (*row("X", 1.0, later), 0, 1), (*row("n", 1.0, None), 1, 2)]
    assert_same_rows(version_diff(spark, table, a, b).collect(), expected)
    assert_same_rows(version_diff(spark, table, b, a).collect(), [(*r[:6], r[7], r[6]) for r in expected])
    assert version_diff(spark, table, a, a).count() == 0
