"""Which readings differ between two stored versions of bronze.

Each version is laid out by received date and has a checksum for every date.
Dates whose checksums agree are never read, so comparing a version with one
that replaced a single day costs two days, however long the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeriform.schemas import MEASURES, READINGS_LANDED
from aeriform.sources.tables import write_table
from aeriform.sources.versions import read_version, write_version

CHECKSUMS = T.StructType(
    [
        T.StructField("received", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("checksum", T.DecimalType(38, 0)),
    ]
)


def _sums(table: str, version: str) -> str:
    return f"{table}_checksums/version={version}"


def reading_hash() -> Column:
    """A 64-bit hash that is equal for equal readings: 0.0 equals -0.0, NaN equals NaN, null equals null."""
    measures = [F.when(F.col(m) == 0, F.lit(0.0).cast("float")).otherwise(F.col(m)) for m in MEASURES]
    # Nulls leave a hash as it is, so which fields are null is hashed as well.
    missing = [F.col(c).isNull() for c in ("device", "timestamp", *MEASURES)]
    return F.xxhash64("device", "timestamp", *measures, *missing)


def write_readings_version(readings: DataFrame, table: str) -> str:
    """Store readings as a new version with its checksums; returns the version's name."""
    spark = readings.sparkSession
    version = write_version(readings.select(*READINGS_LANDED.fieldNames()), table, ("received",))
    stored = read_version(spark, table, READINGS_LANDED, version)
    sums = stored.groupBy("received").agg(F.count(F.lit(1)).alias("rows"), F.sum(reading_hash().cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum"))
    write_table(sums, _sums(table, version))
    return version


def differing_dates(spark: SparkSession, table: str, old: str, new: str) -> list:
    """Received dates on which two versions hold different readings; null stands for rows without a date."""
    a, b = (spark.read.schema(CHECKSUMS).parquet(_sums(table, v)) for v in (old, new))
    unlike = a.exceptAll(b).unionByName(b.exceptAll(a))
    return [r["received"] for r in unlike.select("received").distinct().collect()]


def version_diff(spark: SparkSession, table: str, old: str, new: str) -> DataFrame:
    """Each distinct reading whose number differs, with ``rows_old`` and ``rows_new``.

    Repeats count and order doesn't.  A version compared with itself gives no
    row, and swapping the versions swaps the two numbers.
    """
    dates = differing_dates(spark, table, old, new)
    known = F.col("received").isin([d for d in dates if d is not None])
    differs = known | F.col("received").isNull() if None in dates else known

    def side(version: str, is_old: int) -> DataFrame:
        return read_version(spark, table, READINGS_LANDED, version).where(differs).withColumn("old", F.lit(is_old))

    keys = READINGS_LANDED.fieldNames()
    counted = side(old, 1).unionByName(side(new, 0)).groupBy(*keys).agg(F.sum("old").alias("rows_old"), F.sum(1 - F.col("old")).alias("rows_new"))
    return counted.where("rows_old <> rows_new")
