"""aeriform: air-quality sensor telemetry on Spark.

Loads a CSV device catalogue and a date-partitioned landing zone of JSON
readings, removes retransmitted readings, attaches each reading to the area
its device is installed in, and reports average CO2, humidity and
temperature per area and month.  Raw, cleaned and aggregated tables are
stored as bronze, silver and gold Parquet layers.

Every step is a ``DataFrame -> DataFrame`` function that Spark plans and
runs distributed; I/O happens only in :mod:`aeriform.sources` and the layer
jobs in :mod:`aeriform.plans`.  Incremental ingestion and continuously
updated results live in :mod:`aeriform.streaming`.
"""

from aeriform.schemas import DEVICES, MEASURES, READINGS, READINGS_LANDED

__all__ = ["DEVICES", "MEASURES", "READINGS", "READINGS_LANDED"]
