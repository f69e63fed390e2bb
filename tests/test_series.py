"""Reports in order of time, on readings made up for the tests."""

import datetime as dt

from aeriform.operators.series import device_shift_points, hourly_series, stuck_sensors
from aeriform.schemas import READINGS
from tests.frames import assert_same_rows
from tests.plans import plan_text

NAN = float("nan")


def at(month: int, day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2023, month, day, hour, tzinfo=dt.timezone.utc)


def readings(spark, rows):
    return spark.createDataFrame([(device, ts, value, None, None) for device, ts, value in rows], READINGS)


def found(frame):
    return [(r[0], r[1], r[2].astimezone(dt.timezone.utc), r[3].astimezone(dt.timezone.utc), *r[4:]) for r in frame.collect()]


def test_stretches_across_months_and_interruptions(spark):
    rows = [("a", at(1, 30), 1.0), ("a", at(1, 30), 1.0), ("a", at(1, 31), 5.0), ("a", at(2, 1), 5.0), ("a", at(4, 2), 5.0), ("a", at(4, 3), 6.0)]
    rows += [("a", at(4, 4), 5.0), ("a", at(5, 1), None), ("a", at(5, 2), NAN), ("a", at(5, 3), 5.0)]
    # A time with two values ends a stretch on either side.
    rows += [("b", at(1, 1, h), 0.0 if h % 2 else -0.0) for h in range(6)] + [("b", at(1, 1, 3), 9.0)]
    rows += [(None, at(1, 1), 1.0), (None, at(1, 2), 1.0), ("c", None, 1.0), ("c", at(1, 1), 1.0)]
    expected = [
        ("a", "CO2_level", at(1, 31), at(4, 2), 5.0, 3),
        ("a", "CO2_level", at(4, 4), at(5, 3), 5.0, 2),
        ("b", "CO2_level", at(1, 1, 0), at(1, 1, 2), 0.0, 3),
        ("b", "CO2_level", at(1, 1, 4), at(1, 1, 5), 0.0, 2),
    ]
    assert_same_rows(found(stuck_sensors(readings(spark, rows))), expected)
    assert stuck_sensors(readings(spark, [])).count() == 0


def test_short_gaps_are_filled_on_a_line(spark):
    rows = [("a", at(1, 1, 0), 1.0), ("a", at(1, 1, 0), 1.0), ("a", at(1, 1, 0), 3.0), ("a", at(1, 1, 3), None), ("a", at(1, 1, 7), 9.0)]
    # Eight hours on: one too many to fill.  An infinite value is none.
    rows += [("a", at(1, 1, 15), 5.0), ("a", at(1, 1, 16), float("inf")), (None, at(1, 1), 1.0), ("b", None, 1.0)]
    expected = [("a", at(1, 1, h), {0: 2, 3: 1, 7: 1}.get(h, 0), 2.0 + h, None, None) for h in range(8)]
    expected += [("a", at(1, 1, 15), 1, 5.0, None, None), ("a", at(1, 1, 16), 1, None, None, None)]
    assert_same_rows([tuple(r) for r in hourly_series(readings(spark, rows)).collect()], expected)
    assert hourly_series(readings(spark, [])).count() == 0


def test_largest_shift_against_all_devices(spark):
    # All devices rise in February; only a moves against the others, on the 10th of that month.
    days = [(1, d) for d in range(1, 21)] + [(2, d) for d in range(1, 21)]
    rows = [(device, at(m, d), 100.0 * m + (8.0 if device == "a" and (m, d) >= (2, 10) else 0.0) + d % 2) for m, d in days for device in "abcd"]
    rows += [("once", at(1, 5), 100.0), (None, at(1, 5), 1.0)]
    found = {r["device"]: r for r in device_shift_points(readings(spark, rows)).collect()}
    assert set(found) == set("abcd")
    a = found["a"]
    assert (a["measure"], a["shifted_at"].astimezone(dt.timezone.utc), a["n_before"], a["n_after"]) == ("CO2_level", at(2, 10), 29, 11)
    assert a["shift"] > 7 and a["score"] > found["b"]["score"]
    assert device_shift_points(readings(spark, [])).count() == 0


def test_measures_share_their_shuffles(spark):
    frame = readings(spark, [("a", at(1, 1), 1.0)])
    for report in (stuck_sensors, device_shift_points):
        plan = plan_text(report(frame), "simple")
        # Leaves come last: below the last step that makes a row for each measure, readings are shuffled with all of them.
        assert plan[plan.rindex("Generate ") :].count("Exchange hashpartitioning") >= 2
