"""Spark's readers on whole raw tables against plain-Python readings of the rules."""

import math
import os

import pandas as pd

from aeriform.operators import union_batches
from aeriform.sources import read_landing_zone, read_readings
from tests.brute import reading_rows
from tests.frames import assert_same_rows


def _stage(lines: pd.DataFrame, root: str, folder_of) -> None:
    for keys, group in lines.sort_values("line_no").groupby(["received", "source_file"] if "received" in lines else ["source_file"]):
        path = os.path.join(root, folder_of(keys), keys[-1] if isinstance(keys, tuple) else keys)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(group["line"]) + "\n")


def _table(data_root, variant, name):
    return pd.read_parquet(os.path.join(data_root, variant, f"{name}.parquet"))


def _landing(data_root, variant, scratch):
    lines = _table(data_root, variant, "landing_lines")
    root = os.path.join(scratch, "landing")
    _stage(lines, root, lambda k: f"received={k[0]}")
    return lines, root


def test_landing_scan_follows_the_rules(spark, data_root, scratch):
    for variant in ("sf0.01", "odd"):
        lines, root = _landing(data_root, variant, os.path.join(scratch, variant))
        expected = [
            row + (r.received,) for r in lines.itertuples() for row in reading_rows(r.line)
        ]
        got = read_landing_zone(spark, root).collect()
        assert_same_rows(got, expected)
        plain = read_readings(spark, f"{root}/received=*/*.json")
        assert plain.columns == ["device", "timestamp", "CO2_level", "humidity", "temperature"]
        assert_same_rows(plain.collect(), [r[:5] for r in expected])


def _key(row):
    # Reading identity: null equals null, NaN equals NaN, 0.0 equals -0.0.
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else (0.0 if v == 0 else v)
        return v

    return tuple(norm(v) for v in row)


def _report_text(x):
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    return format(x, ",.3f")


def test_union_keeps_both_batches_whole(spark, data_root, scratch):
    lines, root = _landing(data_root, "odd", scratch)
    readings = _table(data_root, "odd", "readings")
    first = spark.read.parquet(os.path.join(data_root, "odd", "readings.parquet")).drop("source_file")
    both = union_batches(first, read_landing_zone(spark, root))
    scanned = [row + (r.received,) for r in lines.itertuples() for row in reading_rows(r.line)]
    assert both.count() == len(readings) + len(scanned)
    expected = [tuple(r) for r in first.collect()] + scanned
    assert_same_rows(both.collect(), expected)
