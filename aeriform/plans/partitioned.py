"""Silver and gold laid out in ``area=<area>/month=<month>`` folders.

A reader asking for one area and month then opens only that folder.  Folder
names cannot hold every value: an empty area is stored as null, so reading
back always goes through the explicit schema, which also restores the
column order and keeps month an integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriform.schemas import SILVER
from aeriform.sources.tables import read_table, write_table

PARTITION_COLUMNS = ("area", "month")


def write_partitioned_layers(silver: DataFrame, gold: DataFrame | None, root: str) -> tuple[str, str]:
    """Write silver (and gold, when given) partitioned by area and month below ``root``."""
    silver_path, gold_path = f"{root}/silver", f"{root}/gold"
    write_table(silver, silver_path, partition_by=PARTITION_COLUMNS)
    if gold is not None:
        write_table(gold, gold_path, partition_by=PARTITION_COLUMNS)
    return silver_path, gold_path


def read_silver_slice(spark: SparkSession, silver_path: str, area: str, month: int) -> DataFrame:
    """Silver rows of one area and month; the filters prune every other folder."""
    silver = read_table(spark, silver_path, SILVER)
    return silver.where((F.col("area") == F.lit(area)) & (F.col("month") == F.lit(month)))
