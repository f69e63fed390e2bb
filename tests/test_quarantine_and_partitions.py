"""Line-level reports over delivered text, and the partitioned layout."""

import os
from aeriform.plans.partitioned import read_silver_slice, write_partitioned_layers
from aeriform.schemas import GOLD
from aeriform.sources import read_landing_lines, read_table
from tests.frames import assert_same_rows
from tests.landing_fixture import write_day
from tests.plans import plan_text

# Made-up landing lines covering every shape a device upload can take.
LINES = [
    '{"device":"a","timestamp":"2022-01-01T00:00:00Z","CO2_level":1,"humidity":1,"temperature":1,"battery":5}',
    "",
    "   ",
    '{"de',
    '[{"device":"b","timestamp":1641034800,"fw":"1.0"},{"device":"c","timestamp":"2022-13-01T00:00:00Z"}]',
    '{"device":"d","timestamp":"nope","co2_level":3}',
    '{"device":"e","timestamp":"","note":null}',
    '{"device":"f","timestamp":null}',
    '{"device":"g","timestamp":"31/12/2022 10:00"}',
    '{"device":"h","timestamp":"2022-02-30T10:00:00+01:00"}',
    '{"device":"i","timestamp":"2022-02-28T10:00:00.123456+01:00"}',
    "[1, 2]",
    '{"de',
]


def _lines(spark, scratch):
    root = os.path.join(scratch, "landing")
    write_day(root, "2022-01-02", LINES, name="up-1.json")
    return root, read_landing_lines(spark, root)


def test_lines_keep_file_and_number(spark, scratch):
    _, lines = _lines(spark, scratch)
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert got == list(enumerate(LINES, start=1))
    assert {(str(r.received), r.source_file) for r in lines.collect()} == {("2022-01-02", "up-1.json")}


def test_partitioned_layers_round_trip_and_prune(spark, scratch):
    silver = spark.createDataFrame(
        [("Industrial", 1.0, 2.0, 3.0, 4), (" Industrial", 1.0, 2.0, 3.0, 4), ("", 5.0, 5.0, 5.0, 4), (None, 6.0, 6.0, 6.0, None)],
        "area string, CO2_level float, humidity float, temperature float, month int",
    )
    gold = spark.createDataFrame(
        [("Industrial", 4, "1.000", "2.000", "3.000"), ("", 4, "5.000", "5.000", "5.000"), ("007", 12, "1.000", None, "NaN")],
        GOLD,
    )
    silver_path, gold_path = write_partitioned_layers(silver, gold, os.path.join(scratch, "p"))
    back = read_table(spark, gold_path, GOLD)
    assert back.columns == list(GOLD.fieldNames())
    assert_same_rows(
        back.collect(),
        [("Industrial", 4, "1.000", "2.000", "3.000"), (None, 4, "5.000", "5.000", "5.000"), ("007", 12, "1.000", None, "NaN")],
    )
    part = read_silver_slice(spark, silver_path, "Industrial", 4)
    assert [tuple(r) for r in part.collect()] == [("Industrial", 1.0, 2.0, 3.0, 4)]
    plan = plan_text(part)
    assert "PartitionFilters" in plan and "isnotnull(area" in plan
    assert os.path.isdir(os.path.join(silver_path, "area= Industrial", "month=4"))
