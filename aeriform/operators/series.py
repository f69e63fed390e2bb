"""Reports over each device's readings in order of time.

One gateway can send a large share of all readings, so no step gathers a
device's whole history: it is cut into calendar months (``block``), each is
swept in a window of its own, and what crosses a border is settled on a table
of one row for each device, measure and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeriform.functions.calendar import utc_date
from aeriform.operators.clean import dedupe
from aeriform.schemas import MEASURES, READING_KEY


def month_of(ts: Column) -> Column:
    return F.trunc(utc_date(ts), "month")


def stuck_sensors(readings: DataFrame) -> DataFrame:
    """Stretches of two or more successive times at which a device reports one and the same value.

    Returns ``device``, ``measure``, ``started_at``, ``ended_at``, ``value``
    and ``times``.  Repeated readings count once.  A time with several values
    of a measure ends a stretch and belongs to none; readings without the
    value interrupt nothing.

    All measures of a month are swept in one pass over its times.  Times that
    continue no stretch and lie at neither end of their month are left out
    before anything is grouped.
    """
    # Adding zero makes -0.0 the same value as 0.0.
    present = {m: F.when(~F.isnan(m), F.col(m) + F.lit(0.0).cast("float")) for m in MEASURES}
    rows = readings.where("device IS NOT NULL AND timestamp IS NOT NULL").select("device", "timestamp", *[v.alias(m) for m, v in present.items()])
    times = rows.groupBy("device", "timestamp").agg(*[a for m in MEASURES for a in (F.min(m).alias(m), F.max(m).alias(f"{m}_most"))])
    times = times.withColumn("block", month_of(F.col("timestamp"))).repartition("device", "block")

    block = Window.partitionBy("device", "block")
    so_far = block.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = block.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    known = {m: F.col(m).isNotNull() for m in MEASURES}
    single = {m: F.when(F.col(m) == F.col(f"{m}_most"), F.col(m)) for m in MEASURES}
    # A time with several values equals no other, itself included; it counts as NaN, which no single value is.
    value = {m: F.when(known[m], F.coalesce(single[m], F.lit(float("nan")).cast("float"))) for m in MEASURES}
    times = times.withColumns({f"{m}_last": F.last(value[m], ignorenulls=True).over(earlier) for m in MEASURES})
    times = times.withColumns({f"{m}_same": F.coalesce(single[m] == F.col(f"{m}_last"), F.lit(False)) for m in MEASURES} | {f"{m}_at": F.count(m).over(so_far) for m in MEASURES})
    starts = {m: known[m] & ~F.col(f"{m}_same") for m in MEASURES}
    times = times.withColumns({f"{m}_{c}": F.max(F.when(starts[m], F.col(of))).over(so_far) for m in MEASURES for c, of in (("started", "timestamp"), ("first", f"{m}_at"))})
    times = times.withColumns({f"{m}_final": F.max(F.when(starts[m], F.col(f"{m}_at"))).over(block) for m in MEASURES})

    def swept(m: str) -> Column:
        first = F.col(f"{m}_first")
        at_edge = (first == 1) | (first == F.col(f"{m}_final"))
        found = F.struct(F.lit(m).alias("measure"), single[m].alias("value"), F.col(f"{m}_started").alias("started_at"), (F.col(f"{m}_at") - first + 1).alias("times"), at_edge.alias("at_edge"))
        return F.when(known[m] & (F.col(f"{m}_same") | at_edge), found)

    runs = times.select("device", "block", "timestamp", F.inline(F.array_compact(F.array(*[swept(m) for m in MEASURES]))))
    runs = runs.groupBy("device", "measure", "block", "started_at", "at_edge").agg(F.max("timestamp").alias("ended_at"), F.first("value").alias("value"), F.max("times").alias("times"))

    # Only the first and last run of a month can go on in another one; the others stay with their month.
    runs = runs.withColumn("inside", F.when(~F.col("at_edge"), F.col("block")))
    ordered = Window.partitionBy("device", "measure", "inside").orderBy("started_at")
    # Between the first and last run of one month lie others, so these two never join.
    follows = (F.col("value") == F.lag("value").over(ordered)) & (F.col("block") != F.lag("block").over(ordered))
    runs = runs.withColumn("starts", (~F.coalesce(follows, F.lit(False))).cast("int")).withColumn("run", F.sum("starts").over(ordered))
    joined = runs.groupBy("device", "measure", "inside", "run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.first("value").alias("value"), F.sum("times").alias("times")
    )
    return joined.select("device", "measure", "started_at", "ended_at", "value", "times").where("times > 1")


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Distinct readings that have a device and a time; infinite measures and NaN become null."""
    rows = dedupe(readings.where("device IS NOT NULL AND timestamp IS NOT NULL").select(*READING_KEY))
    return rows.withColumns({m: F.when(F.abs(m) < float("inf"), F.col(m)).cast("double") for m in MEASURES})


#: The longest gap that is filled, in hours.
LONGEST_GAP = 6


def hourly_series(readings: DataFrame, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """Each device's measures on a regular hourly grid, short gaps on a straight line.

    Returns ``device``, ``hour`` (its start), ``readings`` (distinct ones in
    that hour) and each measure's mean.  Up to ``longest_gap`` hours without
    a value between two with one are filled, each measure on its own; longer
    gaps stay null.  Hours with neither a reading nor a filled value have no
    row.

    Readings are first reduced to hours, before the shuffle as well, so a
    device's window holds no more rows than the calendar has hours, however
    often it reports.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("h")
    hours = distinct_readings(readings).groupBy("device", hour).agg(F.count(F.lit(1)).alias("readings"), *[F.avg(m).alias(m) for m in MEASURES])

    # A filled hour lies between two hours with readings that are no further apart than this.
    reach = longest_gap + 1
    after = F.lead("h").over(Window.partitionBy("device").orderBy("h"))
    last = F.when(after - F.col("h") <= reach, after - 1).otherwise(F.col("h"))
    grid = hours.withColumn("last", last).withColumn("at", F.explode(F.sequence("h", "last")))
    read = F.col("at") == F.col("h")
    grid = grid.select("device", "at", F.when(read, F.col("readings")).otherwise(0).alias("readings"), *[F.when(read, F.col(m)).alias(m) for m in MEASURES])

    near = Window.partitionBy("device").orderBy("at")
    known = {m: F.when(F.col(m).isNotNull(), F.struct("at", F.col(m).alias("value"))) for m in MEASURES}
    sides = {f"{m}_before": F.last(known[m], ignorenulls=True).over(near.rangeBetween(-longest_gap, -1)) for m in MEASURES}
    sides |= {f"{m}_after": F.first(known[m], ignorenulls=True).over(near.rangeBetween(1, longest_gap)) for m in MEASURES}

    def filled(m: str) -> Column:
        a, b = F.col(f"{m}_before"), F.col(f"{m}_after")
        line = a["value"] + (b["value"] - a["value"]) * (F.col("at") - a["at"]) / (b["at"] - a["at"])
        return F.coalesce(F.col(m), F.when(b["at"] - a["at"] <= reach, line)).alias(m)

    series = grid.withColumns(sides).select("device", F.timestamp_seconds(F.col("at") * 3600).alias("hour"), "readings", *[filled(m) for m in MEASURES])
    return series.where((F.col("readings") > 0) | F.coalesce(*MEASURES).isNotNull())


def device_shift_points(readings: DataFrame) -> DataFrame:
    """When each device's level of a measure shifted most against all devices.

    A value counts by its offset from the mean of all devices' values in its
    UTC month.  Of all ways to part a device's values into earlier and later
    ones, the one with the largest product of both counts and the difference
    in mean offset is returned, the earliest one if several are as large:
    ``device``, ``measure``, ``shifted_at`` (the first later time),
    ``n_before``, ``n_after``, ``shift`` and ``score``, which sets the
    product against the device's usual spread.  Devices with a single time or
    hardly any spread have no row.

    The running sums behind this are made month by month: months are summed
    first, each then starts from the sum of those before it.  All measures of
    a time stay in one row, so that readings are shuffled twice and not once
    for each measure and sum.
    """
    rows = distinct_readings(readings).withColumn("month", month_of(F.col("timestamp")))
    # One row for each calendar month.
    usual = rows.groupBy("month").agg(*[F.avg(m).alias(f"{m}_usual") for m in MEASURES])
    offsets = rows.join(F.broadcast(usual), "month").select("device", "month", "timestamp", *[(F.col(m) - F.col(f"{m}_usual")).alias(m) for m in MEASURES])

    device, by_month = ["device", "measure"], ["device", "month"]
    offsets = offsets.repartition(*by_month)
    sums = [a for m in MEASURES for a in (F.count(m).alias(f"{m}_n"), F.avg(m).alias(f"{m}_mean"), (F.var_pop(m) * F.count(m)).alias(f"{m}_spread"))]
    each = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}_{c}").alias(c) for c in ("n", "mean", "spread")]) for m in MEASURES]))
    months = offsets.groupBy(by_month).agg(*sums).select(*by_month, each).where("n > 0")
    every, earlier = Window.partitionBy(device), Window.partitionBy(device).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("total", F.sum("n").over(every))
    months = months.withColumn("level", F.sum(F.col("n") * F.col("mean")).over(every) / F.col("total"))
    above = F.col("mean") - F.col("level")
    months = months.select(
        *by_month,
        "measure",
        "total",
        "level",
        F.sqrt(F.sum(F.col("spread") + F.col("n") * above * above).over(every) / F.col("total")).alias("spread"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_earlier"),
        F.coalesce(F.sum(F.col("n") * above).over(earlier), F.lit(0.0)).alias("sum_earlier"),
    ).where("spread >= 1e-6")
    device_sums = F.struct("total", "level", "spread", "n_earlier", "sum_earlier")
    months = months.groupBy(by_month).agg(*[F.first(F.when(F.col("measure") == m, device_sums), ignorenulls=True).alias(f"{m}_of") for m in MEASURES])

    times = offsets.groupBy(*by_month, "timestamp").agg(*[a for m in MEASURES for a in (F.count(m).alias(f"{m}_n"), F.sum(m).alias(m))]).join(months, by_month)
    block = Window.partitionBy(by_month)
    before = block.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    sides = {}
    for m in MEASURES:
        sides[f"{m}_before"] = F.col(f"{m}_of.n_earlier") + F.coalesce(F.sum(f"{m}_n").over(before), F.lit(0))
        # How far the earlier values' sum is from what the device's mean would give.
        gap = F.coalesce(F.col(m), F.lit(0.0)) - F.col(f"{m}_n") * F.col(f"{m}_of.level")
        sides[f"{m}_excess"] = F.col(f"{m}_of.sum_earlier") + F.coalesce(F.sum(gap).over(before), F.lit(0.0))
    times = times.withColumns(sides)
    times = times.withColumns({f"{m}_excess": F.when((F.col(f"{m}_n") > 0) & (F.col(f"{m}_before") > 0), F.col(f"{m}_excess")) for m in MEASURES})
    times = times.withColumns({f"{m}_most": F.max(F.abs(f"{m}_excess")).over(block) for m in MEASURES})

    # The best splits of each month, then the first of those that are best for the device.
    def split(m: str) -> Column:
        found = F.struct(F.lit(m).alias("measure"), F.col(f"{m}_before").alias("n_before"), F.col(f"{m}_excess").alias("excess"), F.col(f"{m}_of.total").alias("total"), F.col(f"{m}_of.spread").alias("spread"))
        return F.when(F.abs(f"{m}_excess") >= F.col(f"{m}_most") * (1 - 1e-9), found)

    splits = times.select("device", "timestamp", F.inline(F.array_compact(F.array(*[split(m) for m in MEASURES]))))
    splits = splits.withColumn("most", F.max(F.abs("excess")).over(Window.partitionBy(device))).where(F.abs("excess") >= F.col("most") * (1 - 1e-9))
    best = splits.groupBy(device).agg(F.min(F.struct("timestamp", "n_before", "total", "excess", "spread")).alias("best")).select(*device, "best.*")
    n_after = F.col("total") - F.col("n_before")
    return best.select(
        *device,
        F.col("timestamp").alias("shifted_at"),
        "n_before",
        n_after.alias("n_after"),
        (-F.col("excess") * F.col("total") / (F.col("n_before") * n_after)).alias("shift"),
        (F.abs("excess") / (F.col("spread") * F.sqrt("total"))).alias("score"),
    )
