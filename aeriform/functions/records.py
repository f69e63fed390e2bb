"""Expressions over raw delivered text: JSON landing lines and CSV catalogue lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as devices send it: date 'T' time, optional fraction,
# optional 'Z' or '±HH:MM' offset.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS][XXX]"
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def is_blank(line: Column) -> Column:
    """True for an empty line or one holding only spaces."""
    return F.trim(line) == F.lit("")


def json_records(line: Column) -> Column:
    """The JSON objects a landing line holds, as an array of JSON texts.

    A line holding one object gives that object; a line holding a top-level
    array of objects gives each of them.  A line that is not valid JSON, or
    an array with an element that is not an object, gives null.
    """
    # Spark's JSON functions read the first value of a line and pass over what follows it.
    single = (F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1) & F.try_parse_json(line).isNotNull()
    elements = F.from_json(line, "array<string>")
    all_objects = F.forall(elements, lambda e: F.json_object_keys(e).isNotNull())
    return (
        F.when(single & F.json_object_keys(line).isNotNull(), F.array(line))
        .when(single & elements.isNotNull() & all_objects, elements)
    )


def timestamp_text_is_valid(raw: Column, epoch_seconds: Column) -> Column:
    """Whether a record's timestamp field is one the reading schema can parse.

    ``raw`` is the field as text and ``epoch_seconds`` the field read as a
    JSON integer (null unless the field is an integer).  Valid are ISO-8601
    date-times with real calendar and offset values, and integers of epoch
    seconds.
    """
    iso_ok = raw.rlike(ISO_INSTANT) & F.try_to_timestamp(raw, F.lit(ISO_FORMAT)).isNotNull()
    return epoch_seconds.isNotNull() | F.coalesce(iso_ok, F.lit(False))


def csv_field_count(line: Column) -> Column:
    """Number of fields in a CSV line, splitting at commas outside double quotes."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + F.lit(1)).cast("int")
