"""Monthly averages set side by side: at month's end and now, a device and its peers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeriform.functions.calendar import utc_date
from aeriform.operators.clean import align_key, dedupe, drop_delivery_columns, with_year_month
from aeriform.operators.join import DEFAULT_LIMITS, JoinLimits, attach_devices
from aeriform.schemas import MEASURES, READING_KEY

#: Devices of one area and month are summed in this many parts, so that no task holds them all.
PEER_PARTS = 1024


def _mean(total: str, n: str) -> Column:
    return F.when(F.col(n) > 0, F.col(total) / F.col(n))


def late_delivery_revisions(readings: DataFrame, devices: DataFrame, limits: JoinLimits = DEFAULT_LIMITS) -> DataFrame:
    """Per area, year and month: the averages known when the month ended, and those known now.

    A distinct reading is known at close if any of its deliveries was
    received by the last day of the month it was measured in.  Readings
    without a timestamp belong to no month and are left out.
    """
    once = readings.where(F.col("timestamp").isNotNull()).groupBy(*READING_KEY).agg(F.min("received").alias("arrived"))
    on_time = F.col("arrived") <= F.last_day(utc_date(F.col("timestamp")))
    dated = with_year_month(align_key(once)).withColumn("on_time", F.coalesce(on_time, F.lit(False)))
    totals = {"rows_at_close": F.count_if("on_time"), "rows_final": F.count(F.lit(1))}
    for m in MEASURES:
        for part, value in (("at_close", F.when(F.col("on_time"), F.col(m))), ("final", F.col(m))):
            totals |= {f"n_{part}_{m}": F.count(value), f"sum_{part}_{m}": F.sum(value.cast("double"))}
    per_code = dated.groupBy("code", "year", "month").agg(*[total.alias(name) for name, total in totals.items()])
    # Totals per code and month carry no skew left to salt.
    placed = attach_devices(per_code, devices, ("area",), limits=limits, hot=[])
    per_area = placed.groupBy("area", "year", "month").agg(*[F.sum(name).alias(name) for name in totals])
    means = [_mean(f"sum_{p}_{m}", f"n_{p}_{m}").alias(f"{p}_{m}") for m in MEASURES for p in ("at_close", "final")]
    return per_area.select("area", "year", "month", "rows_at_close", "rows_final", *means)


def _sums_of_others(columns: Sequence[str], group: Sequence[str], order: str) -> dict[str, Column]:
    """``others_<column>``: its sum over all other rows of the group.

    Adds what comes before a row to what comes after it.  Taking the row's
    own value off the group's sum would leave rounding errors of a large one.
    """
    rows = Window.partitionBy(*group)
    before = rows.orderBy(F.asc(order)).rowsBetween(Window.unboundedPreceding, -1)
    after = rows.orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    return {
        f"others_{c}": F.coalesce(F.sum(c).over(before), zero) + F.coalesce(F.sum(c).over(after), zero)
        for c in columns
    }


def sensor_peer_comparison(readings: DataFrame, devices: DataFrame, limits: JoinLimits = DEFAULT_LIMITS) -> DataFrame:
    """Per device, area, year and month: its own averages and those of the area's other devices.

    Averages leave out null, NaN and infinite values, and every reading of
    a peer weighs the same.  A device listed in several areas is compared in
    each, once.  Readings without a timestamp and listings without an area
    are left out.
    """
    timed = readings.where(F.col("timestamp").isNotNull())
    dated = with_year_month(align_key(dedupe(drop_delivery_columns(timed).select(*READING_KEY))))
    totals = []
    for m in MEASURES:
        value = F.col(m).cast("double")
        finite = F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)
        totals += [F.count(finite).alias(f"n_{m}"), F.coalesce(F.sum(finite), F.lit(0.0)).alias(f"sum_{m}")]
    per_code = dated.groupBy("code", "year", "month").agg(F.count(F.lit(1)).alias("readings"), *totals)
    listed = devices.where(F.col("area").isNotNull()).select("code", "area").distinct()
    placed = attach_devices(per_code, listed, ("area",), limits=limits, hot=[])

    group = ["area", "year", "month"]
    columns = [f"{kind}_{m}" for m in MEASURES for kind in ("n", "sum")]
    placed = placed.withColumn("part", F.pmod(F.xxhash64("code"), F.lit(PEER_PARTS)))
    near = placed.withColumns(_sums_of_others(columns, [*group, "part"], "code"))
    parts = placed.groupBy(*group, "part").agg(*[F.sum(c).alias(c) for c in columns])
    far = parts.withColumns(_sums_of_others(columns, group, "part")).drop(*columns)
    far = far.withColumnsRenamed({f"others_{c}": f"far_{c}" for c in columns})
    both = near.join(far, [*group, "part"]).withColumns({f"peers_{c}": F.col(f"others_{c}") + F.col(f"far_{c}") for c in columns})
    means = []
    for m in MEASURES:
        means += [_mean(f"sum_{m}", f"n_{m}").alias(f"own_{m}"), _mean(f"peers_sum_{m}", f"peers_n_{m}").alias(f"peers_{m}")]
    return both.select("code", *group, "readings", *means)
