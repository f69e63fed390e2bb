"""Data-quality reports on readings and the catalogue.

Each report names rows that the main job silently drops, multiplies or
merges, so operators can follow them up.  All of them group before they
join: readings are reduced to one row per device (or per reading) first, so
a join only ever sees a table the size of the fleet, and a hot device
becomes one row per task after the map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeriform.functions.calendar import utc_date, utc_month
from aeriform.operators.clean import dedupe, drop_delivery_columns, with_month
from aeriform.operators.join import join_checked
from aeriform.schemas import READING_KEY


def _codes(devices: DataFrame) -> DataFrame:
    # One row per catalogued code: the join side never exceeds the fleet.
    return devices.where(F.col("code").isNotNull()).select("code").distinct()


def unknown_device_readings(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices that send readings but are missing from the catalogue.

    One row per device value (null is one row) whose text equals no
    catalogued code exactly: ``readings`` counts its distinct readings, and
    ``first_seen`` / ``last_seen`` are its earliest and latest timestamp.
    """
    per_device = (
        dedupe(drop_delivery_columns(readings).select(*READING_KEY))
        .groupBy("device")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    return join_checked(per_device, _codes(devices), F.col("device") == F.col("code"), "left_anti")


def idle_devices(devices: DataFrame, readings: DataFrame) -> DataFrame:
    """Catalogue rows (repeats kept) whose non-null code never sent a reading."""
    listed = devices.where(F.col("code").isNotNull())
    codes = listed.select(F.col("code").alias("listed")).distinct()
    # Readings are scanned once and narrowed to catalogued senders, no more than the catalogue has codes.
    senders = join_checked(readings.select("device"), codes, F.col("device") == F.col("listed"), "left_semi").distinct()
    return listed.join(senders, F.col("code") == F.col("device"), "left_anti").select(
        "code", "type", "area", "customer"
    )


def duplicate_device_codes(devices: DataFrame) -> DataFrame:
    """Codes listed more than once: ``listings`` rows and ``areas`` distinct non-null areas."""
    return (
        devices.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("listings"), F.countDistinct("area").alias("areas"))
        .where(F.col("listings") >= 2)
    )


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Device and time pairs carrying two or more distinct readings.

    The dedupe's map-side partial aggregate collapses retransmitted copies
    before any shuffle, so even a reading repeated a vast number of times
    moves as one row per task; the count per device and time then shuffles
    only distinct readings.
    """
    keyed = readings.where(F.col("device").isNotNull() & F.col("timestamp").isNotNull()).select(*READING_KEY)
    return (
        dedupe(keyed)
        .groupBy("device", "timestamp")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def retransmission_summary(readings: DataFrame) -> DataFrame:
    """Per device: delivered ``rows``, ``distinct_readings``, and ``removed`` repeats.

    Rows are first counted per distinct reading, which spreads a hot device
    over many tasks; the second aggregate then sees one row per reading.
    """
    per_reading = readings.groupBy(*READING_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_reading.groupBy("device")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_readings"))
        .withColumn("removed", F.col("rows") - F.col("distinct_readings"))
    )


def resent_readings(readings: DataFrame) -> DataFrame:
    """Readings delivered on two or more distinct received dates, with the first and last.

    Copies of a reading within a day are collapsed by the map-side partial
    aggregate before the first shuffle; the second shuffle moves one row
    per reading and day.
    """
    per_day = readings.select(*READING_KEY, "received").dropDuplicates()
    return (
        per_day.groupBy(*READING_KEY)
        .agg(
            F.count(F.lit(1)).alias("received_dates"),
            F.min("received").alias("first_received"),
            F.max("received").alias("last_received"),
        )
        .where(F.col("received_dates") >= 2)
    )


def late_readings(readings: DataFrame, min_days: int = 7) -> DataFrame:
    """Rows received ``min_days`` or more after the UTC date they were measured."""
    lag = F.datediff(F.col("received"), utc_date(F.col("timestamp"))).cast("int")
    return (
        readings.where(F.col("timestamp").isNotNull())
        .select("device", "timestamp", "received", lag.alias("lag_days"))
        .where(F.col("lag_days") >= min_days)
    )


def incomplete_readings_report(readings: DataFrame) -> DataFrame:
    """Per received date: rows, rows missing each required field, and complete rows."""
    nulls = {c: F.sum(F.col(c).isNull().cast("long")).alias(f"null_{c}") for c in READING_KEY}
    all_present = F.lit(True)
    for c in READING_KEY:
        all_present = all_present & F.col(c).isNotNull()
    complete = F.sum(all_present.cast("long")).alias("complete")
    return readings.groupBy("received").agg(F.count(F.lit(1)).alias("rows"), *nulls.values(), complete)


def area_label_variants(devices: DataFrame) -> DataFrame:
    """Area texts that name the same area once case and outer spaces are ignored.

    Gold groups areas by exact text, so ``residential`` and `` Residential``
    become groups of their own.  One row per variant of a label that has two
    or more: ``label`` (trimmed, lower case), the ``area`` text as stored, and
    how many catalogue rows use it.
    """
    per_area = (
        devices.where(F.col("area").isNotNull())
        .groupBy("area")
        .agg(F.count(F.lit(1)).alias("listings"))
        .withColumn("label", F.lower(F.trim(F.col("area"))))
    )
    # One row per distinct area text: the window sees the label's few variants.
    variants = F.count(F.lit(1)).over(Window.partitionBy("label"))
    return per_area.withColumn("variants", variants).where(F.col("variants") >= 2).select(
        "label", "area", "listings"
    )


def device_silence_gaps(readings: DataFrame, min_silent_days: int = 7) -> DataFrame:
    """Stretches of ``min_silent_days`` or more UTC days without a reading from a device.

    Readings are first reduced to the distinct days each device reported on,
    so a device sending a large share of all readings still has at most one
    row per day when the window orders its days.  One row per gap:
    ``last_day`` before the silence, ``next_day`` after it, and
    ``silent_days`` strictly between them.  A device that is still silent on
    the last day of all readings has a null ``next_day``.
    """
    days = (
        readings.where(F.col("device").isNotNull() & F.col("timestamp").isNotNull())
        .select("device", utc_date(F.col("timestamp")).alias("day"))
        .distinct()
    )
    following = F.lead("day").over(Window.partitionBy("device").orderBy("day"))
    gaps = days.select("device", F.col("day").alias("last_day"), following.alias("next_day"))
    end = F.date_add(days.agg(F.max("day")).scalar(), 1)
    silent = (F.datediff(F.coalesce("next_day", end), F.col("last_day")) - 1).cast("int")
    return gaps.withColumn("silent_days", silent).where(
        F.col("silent_days") >= min_silent_days
    )


def area_month_coverage(devices: DataFrame, readings: DataFrame) -> DataFrame:
    """Per area and calendar month: catalogued devices, those that reported, and the share.

    ``catalogued`` counts the distinct non-null codes listed in the area,
    ``reporting`` those among them with a timestamped reading in that month
    (any year), and ``share`` is their ratio.  Null area is a group of its
    own.  Readings are first reduced to distinct (device, month) pairs, so
    the join sees at most twelve rows per device.
    """
    listed = devices.where(F.col("code").isNotNull()).select("code", "area").distinct()
    months = (
        readings.where(F.col("device").isNotNull() & F.col("timestamp").isNotNull())
        .select("device", utc_month(F.col("timestamp")).alias("month"))
        .distinct()
    )
    reporting = (
        join_checked(months, listed, F.col("device") == F.col("code"))
        .groupBy("area", "month")
        .agg(F.count(F.lit(1)).alias("reporting"))
    )
    catalogued = listed.groupBy(F.col("area").alias("c_area")).agg(F.count(F.lit(1)).alias("catalogued"))
    joined = reporting.join(catalogued, reporting["area"].eqNullSafe(catalogued["c_area"]))
    return joined.select(
        "area",
        "month",
        "catalogued",
        "reporting",
        (F.col("reporting") / F.col("catalogued")).alias("share"),
    )


def layer_row_counts(devices: DataFrame, readings: DataFrame) -> DataFrame:
    """Rows per layer of one run: bronze inputs, cleaned readings, silver and gold.

    Silver and gold are counted without building them.  Cleaned readings
    are counted per (device, month) and catalogue rows per (code, area); a
    left join of the two gives, in one aggregate, the cleaned count (each
    device and month once), silver (readings times matching catalogue rows)
    and gold (distinct matched area and month pairs).  The readings are
    deduplicated once.
    """
    cleaned = dedupe(drop_delivery_columns(readings).select(*READING_KEY))
    per_device_month = with_month(cleaned).groupBy("device", "month").agg(F.count(F.lit(1)).alias("n"))
    per_code_area = (
        devices.where(F.col("code").isNotNull())
        .groupBy("code", "area")
        .agg(F.count(F.lit(1)).alias("copies"))
        # Marks one area row per code, so a device and month is counted once.
        .withColumn("first", F.row_number().over(Window.partitionBy("code").orderBy("area")) == 1)
    )
    pairs = join_checked(per_device_month, per_code_area, F.col("device") == F.col("code"), "left")
    matched = F.col("code").isNotNull()
    layers = pairs.agg(
        F.coalesce(F.sum(F.when(~matched | F.col("first"), F.col("n"))), F.lit(0)).alias("cleaned"),
        F.coalesce(F.sum(F.col("n") * F.col("copies")), F.lit(0)).alias("silver"),
        F.count_distinct(F.when(matched, F.struct("area", "month"))).alias("gold"),
    )

    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows")

    entries = [F.struct(F.lit(n).alias("layer"), F.col(n).cast("long").alias("rows")) for n in ("cleaned", "silver", "gold")]
    stacked = layers.select(F.explode(F.array(*entries)).alias("x")).select("x.layer", "x.rows")
    return one("bronze_devices", devices).unionByName(one("bronze_readings", readings)).unionByName(stacked)


__all__ = [
    "area_label_variants",
    "area_month_coverage",
    "conflicting_readings",
    "device_silence_gaps",
    "duplicate_device_codes",
    "idle_devices",
    "incomplete_readings_report",
    "late_readings",
    "layer_row_counts",
    "resent_readings",
    "retransmission_summary",
    "unknown_device_readings",
]


def delivery_outcomes(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """What became of each delivered file's rows; the four outcomes add up to ``rows``.

    ``unreadable`` rows carry nothing.  Of all rows that carry one reading,
    that in the earliest received file (then the smallest name) is its first
    delivery and the others are ``repeats``.  First deliveries are ``used``,
    or come from an ``unknown_device``.
    """
    file = ["received", "source_file"]
    empty = F.lit(True)
    for c in READING_KEY:
        empty = empty & F.col(c).isNull()
    # Copies of a reading are reduced to its first delivery before they are shuffled.
    first = readings.where(~empty).groupBy(*READING_KEY).agg(F.min(F.struct(*file)).alias("file")).select("device", "file.*")
    known = join_checked(first, _codes(devices), F.col("device") == F.col("code"), "left").groupBy(*file)
    known = known.agg(F.count(F.lit(1)).alias("first"), F.count("code").alias("used"))
    rows = readings.groupBy(*file).agg(F.count(F.lit(1)).alias("rows"), F.count_if(empty).alias("unreadable"))
    none = F.lit(0).cast("long")
    first, used = F.coalesce("first", none), F.coalesce("used", none)
    return rows.join(known, file, "left").select(
        *file, "rows", "unreadable", (F.col("rows") - F.col("unreadable") - first).alias("repeats"), (first - used).alias("unknown_device"), used.alias("used")
    )
