"""Column expressions built only from Spark's built-in functions.

They stay inside whole-stage code generation: no Python runs per row.
"""

from aeriform.functions.calendar import utc_date, utc_month, utc_year
from aeriform.functions.records import (
    csv_field_count,
    is_blank,
    json_records,
    timestamp_text_is_valid,
)

__all__ = [
    "csv_field_count",
    "is_blank",
    "json_records",
    "timestamp_text_is_valid",
    "utc_date",
    "utc_month",
    "utc_year",
]
