"""Delivered files as raw text lines, with file name and 1-based line number.

The line-level reports (broken JSON, malformed CSV rows) must point at a file
and line.  Spark's line reader keeps no position, so each file is read whole
(``wholetext``) and split on line breaks in the same task: one delivered file
is one task's unit, while the many files of a landing zone spread over the
cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from aeriform.sources.landing import LANDING_GLOB

_LINE_BREAK = r"\r\n|\r|\n"


def _split_lines(reader: DataFrameReader, pattern: str) -> DataFrame:
    # text() has its own wholetext default, so it is passed here, not as an option.
    files = reader.text(pattern, wholetext=True)
    files = files.withColumn("source_file", F.col("_metadata.file_name"))
    # A final line break ends the last line; it does not start an empty one.
    body = F.regexp_replace(F.col("value"), r"(\r\n|\r|\n)$", "")
    lines = files.select("*", F.posexplode(F.split(body, _LINE_BREAK)).alias("pos", "line"))
    # An empty file holds no line at all.
    lines = lines.where(F.length(F.col("value")) > 0)
    return lines.withColumn("line_no", (F.col("pos") + 1).cast("int"))


def read_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of ``<root>/received=*/*.json``: received, source_file, line_no, line."""
    reader = spark.read.option("basePath", root)
    df = _split_lines(reader, f"{root.rstrip('/')}/{LANDING_GLOB}")
    return df.select(F.col("received").cast("date").alias("received"), "source_file", "line_no", "line")


def read_catalogue_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the catalogue CSV files below ``path``: source_file, line_no, line."""
    reader = spark.read.option("recursiveFileLookup", True)
    return _split_lines(reader, path).select("source_file", "line_no", "line")
