"""DataFrame-to-DataFrame steps of the sensor jobs; no I/O happens here."""

from aeriform.operators.aggregate import (
    average_by,
    averages_from_totals,
    format_measures,
    measure_totals,
    sum_totals,
)
from aeriform.operators.clean import (
    align_key,
    clean_readings,
    dedupe,
    drop_delivery_columns,
    drop_incomplete,
    union_batches,
    with_month,
    with_year_month,
)
from aeriform.operators.join import JoinLimits, attach_devices, fits_in_broadcast, hot_keys, join_checked
from aeriform.operators.silver import gold_from_readings, project_silver, silver_rows

__all__ = [
    "JoinLimits",
    "align_key",
    "attach_devices",
    "average_by",
    "averages_from_totals",
    "clean_readings",
    "dedupe",
    "drop_delivery_columns",
    "drop_incomplete",
    "fits_in_broadcast",
    "format_measures",
    "gold_from_readings",
    "hot_keys",
    "join_checked",
    "measure_totals",
    "project_silver",
    "silver_rows",
    "sum_totals",
    "union_batches",
    "with_month",
    "with_year_month",
]
