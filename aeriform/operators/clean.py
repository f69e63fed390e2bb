"""Cleaning steps for readings: dedupe, month, key alignment, completeness."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeriform.functions.calendar import utc_month, utc_year
from aeriform.schemas import DELIVERY_COLUMNS, READING_KEY


def drop_delivery_columns(df: DataFrame) -> DataFrame:
    """Remove ``received`` and ``source_file``: where and when a reading arrived.

    A reading resent on a later day differs only in these columns, so they
    must go before deduplication or the resend would count twice.
    """
    return df.drop(*DELIVERY_COLUMNS)


def dedupe(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per distinct value of ``subset`` (default: every column).

    Rows are equal when every compared column is: null equals null, NaN
    equals NaN and 0.0 equals -0.0.  Spark plans this as a hash aggregate
    with a map-side partial step, so retransmissions inside one input split
    are dropped before the shuffle.  Applying it twice changes nothing.
    """
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def with_month(df: DataFrame, ts_column: str = "timestamp", name: str = "month") -> DataFrame:
    """Append the calendar month 1-12 of ``ts_column`` in UTC as an INT column.

    Null gives null; years merge.  Text timestamps are accepted, and a
    malformed one gives a null month.
    """
    return df.withColumn(name, utc_month(F.col(ts_column), df.schema[ts_column].dataType))


def with_year_month(df: DataFrame, ts_column: str = "timestamp") -> DataFrame:
    """Append calendar ``year`` and ``month`` of ``ts_column`` in UTC, as INT."""
    dtype = df.schema[ts_column].dataType
    return df.withColumns({"year": utc_year(F.col(ts_column), dtype), "month": utc_month(F.col(ts_column), dtype)})


def align_key(df: DataFrame, old: str = "device", new: str = "code") -> DataFrame:
    """Rename the readings' ``device`` column to ``code``, the catalogue's key, in place."""
    return df.withColumnsRenamed({old: new})


def clean_readings(df: DataFrame) -> DataFrame:
    """Readings ready to join: distinct readings with ``month``, keyed by ``code``.

    Delivery columns are dropped first, then repeated readings removed, the
    month added and ``device`` renamed ``code``.  Readings that share a
    device and time but differ in a measure are all kept.
    """
    return align_key(with_month(dedupe(drop_delivery_columns(df))))


def drop_incomplete(df: DataFrame, required: Iterable[str] = READING_KEY) -> DataFrame:
    """Remove rows where any of ``required`` is null; NaN and empty text are values.

    ``DataFrame.dropna`` would also drop NaN measures, so the condition is
    spelled out.
    """
    present = F.lit(True)
    for c in required:
        present = present & F.col(c).isNotNull()
    return df.where(present)


def union_batches(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Concatenate batches of readings by column name, keeping every row (UNION ALL)."""
    out = first
    for other in others:
        out = out.unionByName(other)
    return out
