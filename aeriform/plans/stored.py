"""Jobs over stored typed tables: ``readings`` and ``devices`` as Parquet in one folder.

Each function takes the session and the folder holding
``readings.parquet`` (bronze readings, with ``received`` and
``source_file``), ``devices.parquet`` (the catalogue) and, for the raw
line reports, ``landing_lines.parquet`` (received, source_file, line_no,
line).  Jobs that store a layer write below the session's shared folder
and return what they stored, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from aeriform.operators import audit, compare, quarantine, series
from aeriform.operators.aggregate import average_by, averages_from_totals, format_measures
from aeriform.operators.clean import align_key, clean_readings as clean, dedupe, drop_delivery_columns
from aeriform.operators.clean import drop_incomplete as complete_rows
from aeriform.operators.clean import with_month
from aeriform.operators.join import attach_devices
from aeriform.operators.silver import gold_from_readings, project_silver, silver_rows, totals_by
from aeriform.plans.partitioned import read_silver_slice, write_partitioned_layers
from aeriform.schemas import GOLD, MEASURES, READING_KEY, SILVER
from aeriform.sources.tables import read_table, write_table
from aeriform.storage import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def readings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze readings stored in ``folder``."""
    return _table(spark, folder, "readings")


def devices_table(spark: SparkSession, folder: str) -> DataFrame:
    """The device catalogue stored in ``folder``."""
    return _table(spark, folder, "devices")


# --- row-level steps -------------------------------------------------------


def derive_month(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading row with its calendar month in UTC appended."""
    return with_month(readings_table(spark, folder))


def align_join_key(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with ``device`` renamed ``code``, the catalogue's key, in place."""
    return align_key(readings_table(spark, folder))


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct reading, ignoring where and when it was delivered."""
    return dedupe(drop_delivery_columns(readings_table(spark, folder)))


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct readings with their month, keyed by ``code``."""
    return clean(readings_table(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Reading rows that carry device, timestamp and all three measures."""
    return complete_rows(readings_table(spark, folder), READING_KEY)


def format_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with the three measures rendered as report text."""
    df = readings_table(spark, folder).select("device", "timestamp", *MEASURES)
    return format_measures(df, MEASURES)


def join_devices_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every pairing of a reading row (not deduplicated) with a catalogue row of its code."""
    readings = align_key(readings_table(spark, folder)).select("code", "timestamp", *MEASURES)
    return attach_devices(readings, devices_table(spark, folder), ("type", "area", "customer"))


def project_joined(spark: SparkSession, folder: str) -> DataFrame:
    """The pairings of :func:`join_devices_readings` narrowed to area, measures and month."""
    readings = with_month(align_key(readings_table(spark, folder)).select("code", "timestamp", *MEASURES))
    return project_silver(attach_devices(readings, devices_table(spark, folder), ("area",)))


# --- layers ----------------------------------------------------------------


def silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Store silver (distinct readings paired with catalogue areas) and return it."""
    out = run_dir(spark, "silver")
    write_table(silver_rows(readings_table(spark, folder), devices_table(spark, folder)), out)
    return read_table(spark, out, SILVER)


def gold_frame(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Gold rows: formatted means per area and month of silver, from readings."""
    means = gold_from_readings(readings, devices, ("area",))
    return format_measures(means, [f"avg_{m}" for m in MEASURES])


def gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Store gold computed from readings and the catalogue, and return it."""
    out = run_dir(spark, "gold")
    write_table(gold_frame(readings_table(spark, folder), devices_table(spark, folder)), out)
    return read_table(spark, out, GOLD)


def avg_by_area_month(spark: SparkSession, folder: str) -> DataFrame:
    """Unformatted means per area and calendar month of silver."""
    return gold_from_readings(readings_table(spark, folder), devices_table(spark, folder), ("area",))


def avg_by_area_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Means per area, year and month, keeping different years apart."""
    return gold_from_readings(
        readings_table(spark, folder), devices_table(spark, folder), ("area",), with_year=True
    )


def gold_by_area_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Store the text report of means per area, year and month, beside gold, and return it."""
    out = run_dir(spark, "gold-by-year")
    means = avg_by_area_year_month(spark, folder)
    write_table(format_measures(means, [f"avg_{m}" for m in MEASURES]), out)
    return read_table(spark, out)


def avg_by_type_month(spark: SparkSession, folder: str) -> DataFrame:
    """Means per device type and month, to compare sensor models."""
    return gold_from_readings(readings_table(spark, folder), devices_table(spark, folder), ("type",))


def avg_by_customer_month(spark: SparkSession, folder: str) -> DataFrame:
    """Means per customer and month, for per-customer reports."""
    return gold_from_readings(readings_table(spark, folder), devices_table(spark, folder), ("customer",))


def avg_by_device_month(spark: SparkSession, folder: str) -> DataFrame:
    """Means per device code and month, catalogued or not."""
    return averages_from_totals(totals_by(readings_table(spark, folder), None, ("code",)), ["code", "month"])


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Store readings as Parquet and read them back."""
    out = run_dir(spark, "readings-copy")
    readings = readings_table(spark, folder)
    write_table(readings, out)
    return read_table(spark, out, readings.schema)


def sink_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Store silver and gold in area=/month= folders; return gold read back with its schema.

    Gold is aggregated from silver as computed, not from the partitioned
    copy, where an empty area already reads back as null.  Silver is kept
    (memory, then local disk) between the two writes so the readings are
    deduplicated and joined once; a lost block is recomputed from lineage.
    """
    silver = silver_rows(readings_table(spark, folder), devices_table(spark, folder))
    silver = silver.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        gold = format_measures(average_by(silver, ("area", "month")), [f"avg_{m}" for m in MEASURES])
        _, gold_path = write_partitioned_layers(silver, gold, run_dir(spark, "partitioned"))
    finally:
        silver.unpersist()
    return read_table(spark, gold_path, GOLD)


def read_partitioned_slice(
    spark: SparkSession, folder: str, area: str = "Industrial", month: int = 4
) -> DataFrame:
    """Silver rows of one area and month, read from partitioned silver by pruning."""
    readings, devices = readings_table(spark, folder), devices_table(spark, folder)
    silver_path, _ = write_partitioned_layers(
        silver_rows(readings, devices), None, run_dir(spark, "partitioned")
    )
    return read_silver_slice(spark, silver_path, area, month)


# --- audits ----------------------------------------------------------------


def unknown_device_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that send readings but are missing from the catalogue, with counts and first and last time."""
    return audit.unknown_device_readings(readings_table(spark, folder), devices_table(spark, folder))


def idle_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows whose code never sent a reading."""
    return audit.idle_devices(devices_table(spark, folder), readings_table(spark, folder))


def duplicate_device_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes listed more than once, with the number of listings and distinct areas."""
    return audit.duplicate_device_codes(devices_table(spark, folder))


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Device and time pairs that carry two or more different readings."""
    return audit.conflicting_readings(readings_table(spark, folder))


def retransmission_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: delivered rows, distinct readings, and the repeats cleaning removes."""
    return audit.retransmission_summary(readings_table(spark, folder))


def resent_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings delivered on two or more received dates, with the first and last."""
    return audit.resent_readings(readings_table(spark, folder))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that arrived a week or more after the UTC day they were measured."""
    return audit.late_readings(readings_table(spark, folder))


def incomplete_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per received date: rows, rows missing each required field, complete rows."""
    return audit.incomplete_readings_report(readings_table(spark, folder))


def area_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue area texts that differ only in case or outer spaces."""
    return audit.area_label_variants(devices_table(spark, folder))


def device_silence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, stretches of a week or more without any reading."""
    return audit.device_silence_gaps(readings_table(spark, folder))


def area_month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per area and month, the share of catalogued devices that reported."""
    return audit.area_month_coverage(devices_table(spark, folder), readings_table(spark, folder))


def late_delivery_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, year and month, the means known when the month ended beside those known now."""
    return compare.late_delivery_revisions(readings_table(spark, folder), devices_table(spark, folder))


def sensor_peer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's monthly means beside those of the other devices in its area."""
    return compare.sensor_peer_comparison(readings_table(spark, folder), devices_table(spark, folder))


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches in which a device keeps reporting one unchanged value of a measure."""
    return series.stuck_sensors(readings_table(spark, folder))


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's measures on an hourly grid, with gaps of up to six hours filled."""
    return series.hourly_series(readings_table(spark, folder))


def device_shift_points(spark: SparkSession, folder: str) -> DataFrame:
    """When each device's level of a measure shifted most against all devices."""
    return series.device_shift_points(readings_table(spark, folder))


def delivery_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row accounted for, file by file: used, repeated, from an unknown device or unreadable."""
    return audit.delivery_outcomes(readings_table(spark, folder), devices_table(spark, folder))


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per layer of a run: bronze inputs, cleaned readings, silver and gold."""
    return audit.layer_row_counts(devices_table(spark, folder), readings_table(spark, folder))


def invalid_timestamp_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing records whose timestamp is present but cannot be parsed, with its text."""
    return quarantine.invalid_timestamp_lines(_table(spark, folder, "landing_lines"))


def unknown_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fields devices send outside the reading schema, with record and file counts."""
    return quarantine.unknown_field_report(_table(spark, folder, "landing_lines"))
