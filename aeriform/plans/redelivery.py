"""Replacing the bronze rows of one redelivered landing day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aeriform.schemas import READINGS_LANDED
from aeriform.sources.landing import read_landing_zone
from aeriform.sources.tables import read_table
from aeriform.storage import path_exists


def replace_received_day(
    spark: SparkSession, landing_root: str, bronze_readings: str, day: dt.date | str
) -> DataFrame:
    """Re-ingest ``received=<day>`` and replace only that day's bronze rows.

    Only the one landing folder is scanned (the day is a partition filter),
    and only the ``received=<day>`` folder of bronze is written; every other
    day is left untouched.  A redelivered day without rows empties it.
    Repeating the replace changes nothing.  Returns bronze read back.

    Bronze that a stream loaded can't be changed this way, since its log
    names the files that count; that, and a day that wasn't redelivered, is
    an error before anything is written.
    """
    folder = f"received={day}"
    if path_exists(spark, f"{bronze_readings}/_spark_metadata"):
        raise ValueError(f"{bronze_readings} was loaded incrementally; replace days in bronze of a full run")
    if not path_exists(spark, f"{landing_root}/{folder}"):
        raise FileNotFoundError(f"{landing_root}/{folder}")
    day_rows = read_landing_zone(spark, landing_root, day, day).drop("received")
    day_rows.write.mode("overwrite").parquet(f"{bronze_readings}/{folder}")
    return read_table(spark, bronze_readings, READINGS_LANDED)
