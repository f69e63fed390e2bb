"""Sensor readings: JSON Lines files in a ``received=<date>/`` landing zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriform.functions.records import ISO_FORMAT, is_blank, json_records
from aeriform.schemas import READINGS

#: Files the landing zone scan picks up below its root.
LANDING_GLOB = "received=*/*.json"
#: Landing files as text: the folder name adds ``received``.
LANDED_LINES = "value string, received date"


#: How landing files are parsed.  Zone-less timestamps are UTC instants,
#: whatever the session zone, and text that is no full date-time is null:
#: Spark would otherwise complete a bare time with the current date.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "timeZone": "UTC",
    "timestampFormat": ISO_FORMAT,
    "enableDateTimeParsingFallback": "false",
    "allowSingleQuotes": "false",
}


#: A line that can only hold one flat object: no brace but its first and last.
_FLAT_OBJECT = r"^\s*\{[^{}]*\}\s*$"


def parse_readings(lines: DataFrame) -> DataFrame:
    """Readings from delivered lines (column ``value``), followed by the other columns of ``lines``.

    Most lines are seen to hold a single object at a glance.  Only the others
    are checked as a whole, because Spark's JSON functions pass over text that
    follows a line's first value.
    """
    line = F.col("value")
    broken = F.array(F.lit(None).cast("string"))
    records = F.when(line.rlike(_FLAT_OBJECT), F.array(line)).otherwise(F.coalesce(json_records(line), broken))
    readings = F.transform(records, lambda r: F.from_json(r, READINGS, JSON_OPTIONS))
    others = [c for c in lines.columns if c != "value"]
    found = lines.where(~is_blank(line)).select(F.inline(readings), *others)
    return found.select(*READINGS.fieldNames(), *others)


def read_readings(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read JSON Lines reading files with the fixed reading schema.

    One row per non-blank line, or per element of a line holding a top-level
    array.  Fields bind by exact name; unknown fields are ignored and missing
    ones are null.  Timestamps are ISO-8601 text (no zone means UTC) or
    integer epoch seconds; measures are narrowed to 32-bit floats, a quoted
    number is null but ``"NaN"`` is NaN.  An unparsable field nulls only
    itself, and a line that is not JSON as a whole gives one all-null row,
    even if it begins with a valid object.
    """
    return parse_readings(spark.read.schema("value string").text([paths] if isinstance(paths, str) else list(paths)))


def read_landing_zone(
    spark: SparkSession,
    root: str,
    received_from: dt.date | str | None = None,
    received_to: dt.date | str | None = None,
) -> DataFrame:
    """Read every ``<root>/received=<date>/*.json`` file once, in one scan.

    ``received`` comes from the folder name as a DATE.  Names not ending in
    ``.json`` or starting with ``_`` are skipped.  No matching file raises
    an error rather than returning zero rows.  With ``received_from`` and/or
    ``received_to`` (both inclusive) only the folders in that range are
    read: the bounds become partition filters, so other folders are pruned
    before any file is opened.
    """
    lines = spark.read.schema(LANDED_LINES).option("basePath", root).text(f"{root.rstrip('/')}/{LANDING_GLOB}")
    df = parse_readings(lines)
    if received_from is not None:
        df = df.where(F.col("received") >= F.lit(received_from).cast("date"))
    if received_to is not None:
        df = df.where(F.col("received") <= F.lit(received_to).cast("date"))
    return df
