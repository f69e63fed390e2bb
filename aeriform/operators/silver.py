"""Silver rows and the per-group averages built on them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeriform.functions.calendar import utc_year
from aeriform.operators.aggregate import averages_from_totals, measure_totals, sum_totals
from aeriform.operators.clean import align_key, clean_readings, with_month
from aeriform.operators.join import DEFAULT_LIMITS, JoinLimits, attach_devices, hot_keys
from aeriform.schemas import DELIVERY_COLUMNS, MEASURES

SILVER_COLUMNS = ("area",) + MEASURES + ("month",)


def project_silver(joined: DataFrame) -> DataFrame:
    """Keep the columns the report needs: area, the three measures and month.

    Device and time are gone, so equal rows may be different readings; they
    are all kept and must never be deduplicated.
    """
    return joined.select(*SILVER_COLUMNS)


def silver_rows(
    readings: DataFrame,
    devices: DataFrame,
    *,
    limits: JoinLimits = DEFAULT_LIMITS,
    hot: Sequence | Callable[[], Sequence] | None = None,
) -> DataFrame:
    """Clean readings, attach each to its catalogue area, and narrow to silver columns.

    Unless ``hot`` names them, hot devices are sought among the readings as
    delivered, one column of them, so that deduplication runs only once.
    """
    if hot is None:
        delivered = readings.select(F.col("device").alias("code"))

        def hot() -> Sequence:
            return hot_keys(delivered, "code", limits)

    return project_silver(attach_devices(clean_readings(readings), devices, ("area",), limits=limits, hot=hot))


def totals_by(
    readings: DataFrame,
    devices: DataFrame | None,
    group: Sequence[str],
    *,
    with_year: bool = False,
    limits: JoinLimits = DEFAULT_LIMITS,
    distinct: bool = False,
) -> DataFrame:
    """Mergeable totals of silver rows per ``group`` of catalogue columns and month.

    Readings are deduplicated, then reduced to totals per (code, month)
    before the catalogue is joined: the join sees one row per device and
    month instead of one per reading, and a device sending a large share of
    all readings is no larger there than any other.  Joining totals gives
    the same sums as joining rows, because every reading of a code is paired
    with the same catalogue rows.  With ``devices=None`` the group is the
    reading's own ``code`` and ``group`` must be ``("code",)``.  Pass
    ``distinct=True`` for readings that are already one row per reading, to
    skip the deduplication shuffle.
    """
    clean = align_key(with_month(readings.drop(*DELIVERY_COLUMNS))) if distinct else clean_readings(readings)
    time_keys = ["month"]
    if with_year:
        clean = clean.withColumn("year", utc_year(F.col("timestamp")))
        time_keys = ["year", "month"]
    per_code = measure_totals(clean, ["code", *time_keys])
    if devices is None:
        return per_code
    # Totals per (code, month) carry no skew left to salt.
    joined = attach_devices(per_code, devices, tuple(group), limits=limits, hot=[])
    return sum_totals(joined, [*group, *time_keys])


def gold_from_readings(
    readings: DataFrame,
    devices: DataFrame | None,
    group: Sequence[str] = ("area",),
    *,
    with_year: bool = False,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Unformatted means per ``group`` and month (and year), straight from readings."""
    time_keys = ["year", "month"] if with_year else ["month"]
    totals = totals_by(readings, devices, group, with_year=with_year, limits=limits)
    return averages_from_totals(totals, [*group, *time_keys])
