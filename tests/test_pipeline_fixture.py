"""The whole job on a small landing zone with every odd case, end to end."""

import os

import pytest
from aeriform.sources import read_landing_zone, read_table
from aeriform.operators import clean_readings
from tests.frames import assert_same_rows
from tests.landing_fixture import EXPECTED_GOLD, make_fixture, write_day
from tests.plans import plan_text


def test_no_landing_file_is_an_error(spark, scratch):
    os.makedirs(os.path.join(scratch, "empty", "received=2021-01-01"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_landing_zone(spark, os.path.join(scratch, "empty")).count()


def test_landing_scan_is_one_scan_with_received(spark, scratch):
    _, landing = make_fixture(scratch)
    write_day(landing, "2021-04-01", ['{"device":"skip"}'], name="_hidden.json")
    write_day(landing, "2021-04-01", ['{"device":"skip"}'], name="notes.txt")
    df = read_landing_zone(spark, landing)
    assert df.columns == ["device", "timestamp", "CO2_level", "humidity", "temperature", "received"]
    assert df.where("device = 'skip'").count() == 0
    assert df.count() == 12
    plan = plan_text(df, "simple")
    assert plan.count("FileScan") == plan.count("FileScan text") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_received_range_prunes_folders(spark, scratch):
    _, landing = make_fixture(scratch)
    df = read_landing_zone(spark, landing, "2021-05-01", "2021-05-31")
    assert df.count() == 4
    plan = plan_text(df)
    assert "PartitionFilters" in plan and "received" in plan.split("PartitionFilters")[1].split("\n")[0]


def test_command_line_run(spark, scratch):
    from aeriform.__main__ import main

    devices, landing = make_fixture(scratch)
    out = os.path.join(scratch, "cli")
    main(["run", "--devices", devices, "--landing", landing, "--output", out])
    from aeriform.schemas import GOLD

    assert_same_rows(read_table(spark, os.path.join(out, "gold"), GOLD).collect(), EXPECTED_GOLD)
