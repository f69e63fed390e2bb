"""Landed reading files loaded into bronze once, and then cleared from the landing zone.

Layout below the output root::

    bronze/loaded_readings/version=<load>/received=<date>/   the rows of one load
    bronze/loaded_files/version=<load>/                      the files that it held

A load counts once its list of files is complete, which is written last.  A
run that stops earlier leaves rows that nobody reads, and its files are loaded
by the next run.  A run that stops later has loaded its files for good, and the
next run only clears them.

This module never deletes anything itself: whoever owns the landing zone
passes a function that does, and receives the files whose rows are stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeriform.operators.join import join_checked
from aeriform.schemas import READINGS_LANDED
from aeriform.sources.landing import LANDED_LINES, LANDING_GLOB, parse_readings
from aeriform.sources.tables import write_table
from aeriform.sources.versions import versions, write_version
from aeriform.storage import run_dir

#: A delivered file: a later one of the same name, with another size or time, is a new delivery.
FILE = T.StructType(
    [
        T.StructField("received", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("modified", T.TimestampType()),
    ]
)
LOADED = T.StructType([*FILE.fields, T.StructField("rows", T.LongType()), T.StructField("load", T.StringType())])
STORED = T.StructType([*READINGS_LANDED.fields, T.StructField("source_file", T.StringType()), T.StructField("version", T.StringType())])


def _paths(output_root: str) -> tuple[str, str]:
    root = output_root.rstrip("/")
    return f"{root}/bronze/loaded_readings", f"{root}/bronze/loaded_files"


def landed_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """The files in the landing zone, with their ``path``; contents are not read."""
    reader = spark.read.format("binaryFile").option("basePath", landing_root)
    files = reader.load(f"{landing_root.rstrip('/')}/{LANDING_GLOB}")
    name, when = F.col("_metadata.file_name"), F.col("modificationTime")
    return files.select(F.col("received").cast("date").alias("received"), name.alias("source_file"), F.col("length").alias("bytes"), when.alias("modified"), "path")


def loaded_files(spark: SparkSession, output_root: str) -> DataFrame:
    """Every loaded file with its number of rows and its load."""
    _, record = _paths(output_root)
    complete = versions(spark, record)
    if not complete:
        return spark.createDataFrame([], LOADED)
    found = spark.read.schema(T.StructType([*LOADED.fields, T.StructField("version", T.StringType())])).parquet(record)
    return found.where(F.col("version").isin(complete)).select(*LOADED.fieldNames())


def read_loaded(spark: SparkSession, output_root: str) -> DataFrame:
    """Bronze readings of all complete loads."""
    rows, _ = _paths(output_root)
    loads = [r["load"] for r in loaded_files(spark, output_root).select("load").distinct().collect()]
    if not loads:
        return spark.createDataFrame([], READINGS_LANDED)
    stored = spark.read.schema(STORED).parquet(rows)
    return stored.where(F.col("version").isin(loads)).select(*READINGS_LANDED.fieldNames())


def _same_file(a: DataFrame, b: DataFrame):
    same = a["received"] == b["received"]
    for c in FILE.fieldNames()[1:]:
        same = same & (a[c] == b[c])
    return same


def load_landed(spark: SparkSession, landing_root: str, output_root: str) -> None:
    """Store the rows of every landed file that no earlier load holds.

    Files are listed first, so one that arrives meanwhile waits for the next
    load.  Rows are counted as stored, file by file.
    """
    rows, record = _paths(output_root)
    landed, known = landed_files(spark, landing_root), loaded_files(spark, output_root)
    listed = run_dir(spark, "landed")
    write_table(join_checked(landed, known, _same_file(landed, known), "left_anti").select(*FILE.fieldNames()), listed)
    new = spark.read.schema(FILE).parquet(listed)
    if new.isEmpty():
        return
    text = spark.read.schema(LANDED_LINES).option("basePath", landing_root).text(f"{landing_root.rstrip('/')}/{LANDING_GLOB}")
    lines = text.select("value", "received", F.col("_metadata.file_name").alias("source_file"))
    wanted = join_checked(lines, new.select("received", "source_file"), ["received", "source_file"], "left_semi")
    load = write_version(parse_readings(wanted), rows, ("received",), rebalance=False)

    counts = spark.read.schema(STORED).parquet(f"{rows}/version={load}").groupBy("received", "source_file").agg(F.count(F.lit(1)).alias("rows"))
    held = new.join(counts, ["received", "source_file"], "left").withColumns({"rows": F.coalesce("rows", F.lit(0)), "load": F.lit(load)})
    write_version(held.select(*LOADED.fieldNames()), record)


def load_and_clear(
    spark: SparkSession, landing_root: str, output_root: str, remove: Callable[[Iterator[Row]], None]
) -> DataFrame:
    """One round: load new files, then have those removed whose rows are stored; returns all loaded files.

    ``remove`` runs in the tasks of a Spark job and gets an iterator of rows
    with the ``path`` of each file.  It should pass over files that are gone,
    since a task may run twice.  An empty landing zone is no error here.
    """
    try:
        load_landed(spark, landing_root, output_root)
        landed = landed_files(spark, landing_root)
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return loaded_files(spark, output_root)
    stored = loaded_files(spark, output_root)
    join_checked(landed, stored, _same_file(landed, stored), "left_semi").select("path").foreachPartition(remove)
    return stored
