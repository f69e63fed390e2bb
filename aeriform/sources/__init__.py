"""Readers of the delivered files and the Parquet layers, and the layer writer."""
from aeriform.sources.landing import read_landing_zone, read_readings
from aeriform.sources.lines import read_catalogue_lines, read_landing_lines
from aeriform.sources.tables import read_table, write_table

__all__ = [
    "read_catalogue_lines",
    "read_landing_lines",
    "read_landing_zone",
    "read_readings",
    "read_table",
    "write_table",
]
