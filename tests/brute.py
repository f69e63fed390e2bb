"""Plain-Python readings of delivered text, written straight from the rules.

Slow and single-machine on purpose: they state what the Spark readers must
return, line by line, for tests on whole small tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import re

import numpy as np

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def parse_timestamp(v):
    """ISO-8601 date-time text (no zone means UTC) or integer epoch seconds; else None."""
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v)
    if not isinstance(v, str):
        return None
    m = ISO.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    if frac:
        t += dt.timedelta(microseconds=int((frac[1:] + "000000")[:6]))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def parse_measure(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(np.float32(v))
    if v == "NaN":
        return float("nan")
    return None


def parse_device(v):
    if v is None or isinstance(v, (dict, list, bool)):
        return None
    return v if isinstance(v, str) else str(v)


def reading_rows(line: str) -> list[tuple]:
    """Rows one landing line gives: none if blank, one all-null row if not JSON."""
    if line.strip() == "":
        return []
    try:
        value = json.loads(line)
    except ValueError:
        return [(None, None, None, None, None)]
    records = value if isinstance(value, list) else [value]
    rows = []
    for rec in records:
        if not isinstance(rec, dict):
            rows.append((None, None, None, None, None))
            continue
        rows.append(
            (
                parse_device(rec.get("device")),
                parse_timestamp(rec.get("timestamp")),
                parse_measure(rec.get("CO2_level")),
                parse_measure(rec.get("humidity")),
                parse_measure(rec.get("temperature")),
            )
        )
    return rows


def catalogue_rows(line: str) -> list[tuple]:
    """The row one catalogue data line gives: four fields by position."""
    fields = next(csv.reader([line]))
    fields = (fields + [None] * 4)[:4]
    return [tuple(None if f in ("", None) else f for f in fields)]
