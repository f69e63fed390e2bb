"""Physical plans of the stored-table jobs: built-in expressions only, pruned scans."""

import os

import pytest

from aeriform.plans import stored
from tests.plans import plan_text
from tests.test_stored_sql import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Jobs that only need the reading itself never read where it was delivered.
READING_ONLY = ["dedupe_readings", "clean_readings", "silver_layer", "avg_by_area_month", "conflicting_readings",
                "unknown_device_readings", "avg_by_device_month", "format_measures"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_plan(spark, folder, name):
    plan = plan_text(JOBS[name](spark, folder), "extended")
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", READING_ONLY)
def test_delivery_columns_are_not_read(spark, folder, name):
    df = JOBS[name](spark, folder) if name != "silver_layer" else stored.silver_rows(
        stored.readings_table(spark, folder), stored.devices_table(spark, folder)
    )
    scans = [line for line in plan_text(df).splitlines() if line.strip().startswith("ReadSchema")]
    assert scans and all("source_file" not in s and "received" not in s for s in scans), scans
