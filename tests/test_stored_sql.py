"""Stored-table jobs against their plain SQL statements, on whole tables.

Runs every job of :mod:`aeriform.plans.stored` on the sf0.01 tables and on
the small copy with nulls, repeated rows and repeated keys, and compares the
rows with DuckDB running the job's SQL statement.
"""

import os

import pytest

from aeriform.plans import stored
from aeriform.plans.stored_sql import BY_QUERY
from tests.frames import assert_same_rows, duckdb_rows

JOBS = {
    "derive_month": stored.derive_month,
    "align_join_key": stored.align_join_key,
    "dedupe_readings": stored.dedupe_readings,
    "clean_readings": stored.clean_readings,
    "drop_incomplete": stored.drop_incomplete,
    "format_measures": stored.format_readings,
    "join_devices_readings": stored.join_devices_readings,
    "project_silver": stored.project_joined,
    "silver_layer": stored.silver_layer,
    "gold_layer": stored.gold_layer,
    "avg_by_area_month": stored.avg_by_area_month,
    "avg_by_area_year_month": stored.avg_by_area_year_month,
    "avg_by_type_month": stored.avg_by_type_month,
    "avg_by_customer_month": stored.avg_by_customer_month,
    "avg_by_device_month": stored.avg_by_device_month,
    "sink_parquet": stored.sink_parquet,
    "sink_partitioned": stored.sink_partitioned,
    "read_partitioned_slice": stored.read_partitioned_slice,
    "unknown_device_readings": stored.unknown_device_readings,
    "idle_devices": stored.idle_devices,
    "duplicate_device_codes": stored.duplicate_device_codes,
    "conflicting_readings": stored.conflicting_readings,
    "retransmission_summary": stored.retransmission_summary,
    "resent_readings": stored.resent_readings,
    "late_readings": stored.late_readings,
    "incomplete_readings_report": stored.incomplete_readings_report,
    "layer_row_counts": stored.layer_row_counts,
    "invalid_timestamp_lines": stored.invalid_timestamp_lines,
    "unknown_field_report": stored.unknown_field_report,
    "area_label_variants": stored.area_label_variants,
    "device_silence_gaps": stored.device_silence_gaps,
    "area_month_coverage": stored.area_month_coverage,
    "gold_by_area_year_month_formatted": stored.gold_by_area_year_month,
    "late_delivery_revisions": stored.late_delivery_revisions,
    "sensor_peer_comparison": stored.sensor_peer_comparison,
    "stuck_sensors": stored.stuck_sensors,
    "delivery_outcomes": stored.delivery_outcomes,
    "hourly_series": stored.hourly_series,
    "device_shift_points": stored.device_shift_points,
}


@pytest.mark.parametrize("variant", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_its_sql(spark, data_root, name, variant):
    folder = os.path.join(data_root, variant)
    if not os.path.isdir(folder):
        pytest.skip(f"no {variant} tables")
    df = JOBS[name](spark, folder)
    cols, expected = duckdb_rows(folder, BY_QUERY[name])
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, cols)
