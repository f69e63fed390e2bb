"""Calendar parts of an instant, computed in UTC whatever the session zone.

``F.month(ts)`` reads a timestamp in the session time zone, so the same job
would give different months on clusters configured differently.  These
helpers count whole days since the epoch instead, which depends on nothing
but the instant.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC; null stays null."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def _as_date(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return utc_date(col)
    if isinstance(dtype, (T.DateType, T.TimestampNTZType)):
        return F.to_date(col)
    # Text such as '2021-01-01' or an ISO instant; malformed text gives null
    # instead of failing the job under ANSI mode.
    return utc_date(F.try_to_timestamp(col.cast("string")))


def utc_month(col: Column, dtype: T.DataType = T.TimestampType()) -> Column:
    """Calendar month 1-12 of ``col`` in UTC, as INT; years are not part of it."""
    return F.month(_as_date(col, dtype)).cast("int")


def utc_year(col: Column, dtype: T.DataType = T.TimestampType()) -> Column:
    """Calendar year of ``col`` in UTC, as INT."""
    return F.year(_as_date(col, dtype)).cast("int")
