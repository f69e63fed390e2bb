"""Erasing customers, their devices and those devices' readings from all stored layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriform.operators.join import join_checked
from aeriform.plans.layers import LayerPaths, build_gold, build_silver, read_bronze
from aeriform.schemas import DEVICES, READINGS_LANDED
from aeriform.sources.tables import read_table, write_table
from aeriform.sources.versions import read_version, version_path, versions, write_version
from aeriform.storage import list_names, path_exists, run_dir


def erased_codes(catalogue: DataFrame, customers: Sequence[str]) -> DataFrame:
    """Codes that the catalogue lists for these customers alone."""
    theirs = F.coalesce(F.col("customer").isin(list(customers)), F.lit(False))
    listed = catalogue.where("code IS NOT NULL").groupBy("code").agg(F.every(theirs).alias("erased"))
    return listed.where("erased").select("code")


def _replace_days(rows: DataFrame, table: str) -> None:
    """Replace the ``received`` days that ``rows`` holds, and no other."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("received").parquet(table)


def erase_readings(spark: SparkSession, codes: DataFrame, paths: LayerPaths) -> None:
    """Rewrite the days of bronze readings on which one of ``codes`` reported, without its readings.

    What stays of those days is stored beside bronze first.  If a run stops
    while days are being replaced, the next one puts them back from there.
    """
    kept = f"{paths.root}/bronze/days_without_erased"
    if path_exists(spark, f"{kept}/_SUCCESS"):
        _replace_days(read_table(spark, kept, READINGS_LANDED), paths.bronze_readings)
    readings = read_table(spark, paths.bronze_readings, READINGS_LANDED)
    same = F.col("device") == F.col("code")
    # One row for each calendar day at the most.
    days = [r["received"] for r in join_checked(readings.select("device", "received"), codes, same, "left_semi").select("received").distinct().collect()]
    if days:
        left = join_checked(readings.where(F.col("received").isin(days)), codes, same, "left_anti")
        write_table(left, kept, ("received",), rebalance=False)
        staying = read_table(spark, kept, READINGS_LANDED)
        _replace_days(staying, paths.bronze_readings)
        nothing = spark.createDataFrame([], READINGS_LANDED).drop("received")
        for day in set(days) - {r["received"] for r in staying.select("received").distinct().collect()}:
            write_table(nothing, f"{paths.bronze_readings}/received={day}")
    if path_exists(spark, kept):
        write_table(spark.createDataFrame([], READINGS_LANDED), kept)


def erase_customers(spark: SparkSession, customers: Sequence[str], output_root: str) -> DataFrame:
    """Remove customers from bronze, rebuild silver and gold, and return the bronze readings that stay.

    Names compare exactly.  A device that the catalogue also lists for
    someone else, or for nobody, keeps its readings.  Earlier versions of the
    catalogue lose the customers' rows too.

    The catalogue tells whose readings to erase, so it changes only after
    them.  After a stop, run the erasure again before any other job.  Readings
    that incremental loads keep in tables of their own aren't covered; an
    output that has such tables is an error, before anything is changed.
    """
    paths = LayerPaths(output_root.rstrip("/"))
    others = [n for n in list_names(spark, f"{paths.root}/bronze") if n.endswith("_readings")]
    if others:
        raise ValueError(f"{paths.root}/bronze holds readings that can't be erased: {', '.join(others)}")
    catalogue, _ = read_bronze(spark, paths)
    erase_readings(spark, erased_codes(catalogue, customers), paths)

    theirs = F.coalesce(F.col("customer").isin(list(customers)), F.lit(False))
    earlier = versions(spark, paths.bronze_devices)
    write_version(catalogue.where(~theirs), paths.bronze_devices)
    build_silver(spark, paths)
    build_gold(spark, paths)
    for version in earlier:
        rows = read_version(spark, paths.bronze_devices, DEVICES, version)
        if not rows.where(theirs).isEmpty():
            # A table can't be read while it is replaced.
            staying = run_dir(spark, "catalogue")
            write_table(rows.where(~theirs), staying)
            write_table(read_table(spark, staying, DEVICES), version_path(paths.bronze_devices, version))
    return read_table(spark, paths.bronze_readings, READINGS_LANDED)
