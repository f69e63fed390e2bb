"""Newly delivered catalogue files applied to the stored catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aeriform.operators.join import join_checked
from aeriform.plans.layers import LayerPaths, build_gold, build_silver, read_bronze
from aeriform.sources.catalogue import read_devices
from aeriform.sources.versions import write_version


def replace_listed(catalogue: DataFrame, delivered: DataFrame) -> DataFrame:
    """``catalogue`` with the rows of every code that ``delivered`` lists replaced by the delivered ones.

    Codes compare exactly, and rows without a code replace nothing.  All
    delivered rows are in the result, repeats included.
    """
    codes = delivered.select("code").where("code IS NOT NULL").distinct()
    return join_checked(catalogue, codes, "code", "left_anti").select(catalogue.columns).unionByName(delivered)


def update_catalogue(
    spark: SparkSession,
    devices_path: str | Sequence[str],
    output_root: str,
    *,
    complete_only: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Apply delivered catalogue files and rebuild silver and gold from stored readings; returns gold.

    Moved devices count in their new area from then on, for all their
    readings, and newly listed ones appear.  No landing file is read, and
    stored readings stay as they are.  The new catalogue takes the old one's
    place when it is complete; after a stop, run the update again.
    """
    paths = LayerPaths(output_root.rstrip("/"))
    catalogue, _ = read_bronze(spark, paths)
    write_version(replace_listed(catalogue, read_devices(spark, devices_path)), paths.bronze_devices)
    build_silver(spark, paths, complete_only=complete_only, partition_by=partition_by)
    return build_gold(spark, paths, partition_by)
