"""A small landing zone and catalogue with the odd cases the job must handle.

All device codes, areas and values are made up for the tests.
"""

import os

DEVICES_CSV = """code,type,area,customer
d1,air,North,c1
d2,air,North,c1
d3,air,South,c2
d4,air,East,c2
d5,air,,c2
d6,air,West,c3
d6,air,South,c3
"""

# A duplicate within one file, and an unknown device.
DAY_2021_04_01 = [
    '{"device":"d1","timestamp":"2021-04-01T10:00:00Z","CO2_level":1000,"humidity":60,"temperature":20}',
    '{"device":"d1","timestamp":"2021-04-01T10:00:00Z","CO2_level":1000,"humidity":60,"temperature":20}',
    '{"device":"d2","timestamp":"2021-04-01T10:00:00Z","CO2_level":1500,"humidity":70,"temperature":22}',
    '{"device":"d9","timestamp":"2021-04-01T10:00:00Z","CO2_level":600,"humidity":30,"temperature":18}',
]
# A resend on a later day, a conflicting reading, an offset that crosses a
# month boundary, and a broken line.
DAY_2021_05_01 = [
    '{"device":"d1","timestamp":"2021-04-01T10:00:00Z","CO2_level":1000,"humidity":60,"temperature":20}',
    '{"device":"d1","timestamp":"2021-04-01T10:00:00Z","CO2_level":1100,"humidity":60,"temperature":20}',
    '{"device":"d3","timestamp":"2021-04-30T23:30:00-02:00","CO2_level":800,"humidity":50,"temperature":null}',
    "{broken",
]
# A second year, a rounding tie, join fan-out, and a bad timestamp.
DAY_2022_04_01 = [
    '{"device":"d1","timestamp":"2022-04-01T10:00:00Z","CO2_level":1400,"humidity":null,"temperature":26}',
    '{"device":"d5","timestamp":"2022-04-01T10:00:00Z","CO2_level":500,"humidity":40,"temperature":0.0625}',
    '{"device":"d6","timestamp":"2022-04-01T10:00:00Z","CO2_level":700,"humidity":45,"temperature":19}',
    '{"device":"d3","timestamp":"nope","CO2_level":900,"humidity":55,"temperature":21}',
]

EXPECTED_GOLD = [
    ("North", 4, "1,250.000", "63.333", "22.000"),
    ("South", 4, "700.000", "45.000", "19.000"),
    ("South", 5, "800.000", "50.000", None),
    ("South", None, "900.000", "55.000", "21.000"),
    ("West", 4, "700.000", "45.000", "19.000"),
    (None, 4, "500.000", "40.000", "0.062"),
]

DAYS = {"2021-04-01": DAY_2021_04_01, "2021-05-01": DAY_2021_05_01, "2022-04-01": DAY_2022_04_01}


def write_day(root: str, day: str, lines: list[str], name: str = "a.json") -> str:
    folder = os.path.join(root, f"received={day}")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def make_fixture(base: str) -> tuple[str, str]:
    """Write the catalogue and landing zone below ``base``; return their paths."""
    devices = os.path.join(base, "devices", "devices.csv")
    os.makedirs(os.path.dirname(devices))
    with open(devices, "w") as f:
        f.write(DEVICES_CSV)
    landing = os.path.join(base, "landing")
    for day, lines in DAYS.items():
        write_day(landing, day, lines)
    return devices, landing
