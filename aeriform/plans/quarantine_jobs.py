"""Ingest with quarantine: keep the evidence of malformed delivered lines.

The bronze layer is written as usual (a broken JSON line still becomes an
all-null reading, a malformed CSV row is still padded or cut), and the
offending lines are stored in a table of their own with file and line
number, so they can be inspected and resent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeriform.operators.quarantine import bad_catalogue_rows, broken_json_lines
from aeriform.sources.catalogue import read_devices
from aeriform.sources.landing import read_landing_zone
from aeriform.sources.lines import read_catalogue_lines, read_landing_lines
from aeriform.sources.tables import read_table, write_table


def quarantine_landing(spark: SparkSession, landing_root: str, output_root: str) -> DataFrame:
    """Write bronze readings and the broken landing lines; return the quarantine table."""
    out = output_root.rstrip("/")
    write_table(
        read_landing_zone(spark, landing_root), f"{out}/bronze/readings", partition_by=("received",), rebalance=False
    )
    write_table(broken_json_lines(read_landing_lines(spark, landing_root)), f"{out}/quarantine/landing")
    return read_table(spark, f"{out}/quarantine/landing").select("received", "source_file", "line_no", "line")


def quarantine_catalogue(spark: SparkSession, catalogue_path: str, output_root: str) -> DataFrame:
    """Write bronze devices and the catalogue rows with a wrong field count; return the latter."""
    out = output_root.rstrip("/")
    write_table(read_devices(spark, catalogue_path), f"{out}/bronze/devices")
    write_table(bad_catalogue_rows(read_catalogue_lines(spark, catalogue_path)), f"{out}/quarantine/catalogue")
    return read_table(spark, f"{out}/quarantine/catalogue").select("source_file", "line_no", "line", "fields")
