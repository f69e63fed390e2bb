"""Incremental ingest, streaming jobs, totals upsert and day replacement."""

import os
import time

import pytest
from pyspark.sql import functions as F

from aeriform.operators import clean_readings
from aeriform.sources import read_readings
from tests.landing_fixture import DEVICES_CSV


def _devices(scratch):
    path = os.path.join(scratch, "devices.csv")
    with open(path, "w") as f:
        f.write(DEVICES_CSV)
    return path


def test_only_full_date_times_are_timestamps(spark, scratch):
    good = ["2022-04-01T10:00:00", "2022-04-01T10:00:00Z", "2022-04-01T12:00:00.000+02:00"]
    bad = ["10:00", "T10:00:00", "2022", "2022-04-01", "2022-04-01 10:00:00", "2022-13-01T10:00:00", "2022-04-01T10:00:00+25:00"]
    path = os.path.join(scratch, "readings.json")
    with open(path, "w") as f:
        f.writelines(f'{{"device": "d", "timestamp": "{t}"}}\n' for t in good + bad)
    found = [r[0] for r in read_readings(spark, path).select(F.unix_timestamp("timestamp")).collect()]
    assert found == [1648807200] * len(good) + [None] * len(bad)
