"""Plain SQL statements (DuckDB dialect) of the jobs in :mod:`aeriform.plans.stored`.

Each constant states in plain SQL what one job returns, over views named
``readings``, ``devices`` and ``landing_lines``.  The tests run them on
DuckDB and compare the rows with the Spark jobs' rows.  Months are taken in
UTC (``AT TIME ZONE 'UTC'``) so the result does not depend on the session.
"""


def _fmt(x: str) -> str:
    # Report text of a DOUBLE: three half-even decimals, thousands separated.
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' "
        f"WHEN {x} = 'Infinity'::DOUBLE THEN '∞' WHEN {x} = '-Infinity'::DOUBLE THEN '-∞' "
        f"ELSE format('{{:,.3f}}', {x}) END"
    )


def _month(ts: str) -> str:
    return f'CAST(month({ts} AT TIME ZONE \'UTC\') AS INTEGER)'


def _year(ts: str) -> str:
    return f'CAST(year({ts} AT TIME ZONE \'UTC\') AS INTEGER)'


DISTINCT_READINGS = """
SELECT DISTINCT device, "timestamp", CO2_level, humidity, temperature FROM readings
"""

READINGS_WITH_MONTH = f"""
SELECT *, {_month('"timestamp"')} AS month FROM readings
"""

READINGS_KEYED_BY_CODE = """
SELECT device AS code, "timestamp", CO2_level, humidity, temperature, received, source_file FROM readings
"""

CLEANED_READINGS = f"""
SELECT device AS code, "timestamp", CO2_level, humidity, temperature, {_month('"timestamp"')} AS month
FROM ({DISTINCT_READINGS})
"""

COMPLETE_READINGS = """
SELECT * FROM readings
WHERE device IS NOT NULL AND "timestamp" IS NOT NULL AND CO2_level IS NOT NULL
  AND humidity IS NOT NULL AND temperature IS NOT NULL
"""

FORMATTED_READINGS = f"""
SELECT device, "timestamp",
       {_fmt('CAST(CO2_level AS DOUBLE)')} AS CO2_level,
       {_fmt('CAST(humidity AS DOUBLE)')} AS humidity,
       {_fmt('CAST(temperature AS DOUBLE)')} AS temperature
FROM readings
"""

READING_DEVICE_PAIRS = """
SELECT r.device AS code, r."timestamp", r.CO2_level, r.humidity, r.temperature, d.type, d.area, d.customer
FROM readings r JOIN devices d ON r.device = d.code
"""

PAIRS_NARROWED = f"""
SELECT d.area, r.CO2_level, r.humidity, r.temperature, {_month('r."timestamp"')} AS month
FROM readings r JOIN devices d ON r.device = d.code
"""

SILVER_ROWS = f"""
SELECT d.area, c.CO2_level, c.humidity, c.temperature, {_month('c."timestamp"')} AS month,
       {_year('c."timestamp"')} AS year, d.type, d.customer
FROM ({DISTINCT_READINGS}) c JOIN devices d ON c.device = d.code
"""

SILVER = f"""
SELECT area, CO2_level, humidity, temperature, month FROM ({SILVER_ROWS})
"""


def _means(keys: str, source: str) -> str:
    return f"""
SELECT {keys},
       avg(CAST(CO2_level AS DOUBLE)) AS avg_CO2_level,
       avg(CAST(humidity AS DOUBLE)) AS avg_humidity,
       avg(CAST(temperature AS DOUBLE)) AS avg_temperature
FROM ({source}) GROUP BY {keys}
"""


MEANS_BY_AREA_MONTH = _means("area, month", SILVER_ROWS)
MEANS_BY_AREA_YEAR_MONTH = _means("area, year, month", SILVER_ROWS)
MEANS_BY_TYPE_MONTH = _means("type, month", SILVER_ROWS)
MEANS_BY_CUSTOMER_MONTH = _means("customer, month", SILVER_ROWS)
MEANS_BY_DEVICE_MONTH = _means("code, month", CLEANED_READINGS)

GOLD = f"""
SELECT area, month, {_fmt('avg_CO2_level')} AS avg_CO2_level, {_fmt('avg_humidity')} AS avg_humidity,
       {_fmt('avg_temperature')} AS avg_temperature
FROM ({MEANS_BY_AREA_MONTH})
"""

GOLD_READ_FROM_FOLDERS = f"""
SELECT CASE WHEN area = '' THEN NULL ELSE area END AS area, month, avg_CO2_level, avg_humidity, avg_temperature
FROM ({GOLD})
"""

SILVER_SLICE_INDUSTRIAL_APRIL = f"""
SELECT * FROM ({SILVER}) WHERE area = 'Industrial' AND month = 4
"""

READINGS_COPY = "SELECT * FROM readings"

UNKNOWN_DEVICE_READINGS = f"""
SELECT device, count(*) AS readings, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM ({DISTINCT_READINGS}) r
WHERE device IS NULL OR NOT EXISTS (SELECT 1 FROM devices d WHERE d.code = r.device)
GROUP BY device
"""

IDLE_DEVICES = """
SELECT code, type, area, customer FROM devices d
WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM readings r WHERE r.device = d.code)
"""

DUPLICATE_DEVICE_CODES = """
SELECT code, count(*) AS listings, count(DISTINCT area) AS areas
FROM devices WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 2
"""

CONFLICTING_READINGS = f"""
SELECT device, "timestamp", count(*) AS variants
FROM ({DISTINCT_READINGS})
WHERE device IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY device, "timestamp" HAVING count(*) >= 2
"""

RETRANSMISSION_SUMMARY = """
SELECT device, sum(copies) AS rows, count(*) AS distinct_readings, sum(copies) - count(*) AS removed
FROM (SELECT device, count(*) AS copies FROM readings
      GROUP BY device, "timestamp", CO2_level, humidity, temperature)
GROUP BY device
"""

RESENT_READINGS = """
SELECT device, "timestamp", CO2_level, humidity, temperature,
       count(DISTINCT received) AS received_dates, min(received) AS first_received, max(received) AS last_received
FROM readings
GROUP BY device, "timestamp", CO2_level, humidity, temperature
HAVING count(DISTINCT received) >= 2
"""

LATE_READINGS = """
SELECT device, "timestamp", received,
       CAST(received - CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lag_days
FROM readings
WHERE "timestamp" IS NOT NULL AND received - CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) >= 7
"""

INCOMPLETE_READINGS_REPORT = """
SELECT received, count(*) AS rows,
       count(*) FILTER (WHERE device IS NULL) AS null_device,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE CO2_level IS NULL) AS null_CO2_level,
       count(*) FILTER (WHERE humidity IS NULL) AS null_humidity,
       count(*) FILTER (WHERE temperature IS NULL) AS null_temperature,
       count(*) FILTER (WHERE device IS NOT NULL AND "timestamp" IS NOT NULL AND CO2_level IS NOT NULL
                          AND humidity IS NOT NULL AND temperature IS NOT NULL) AS complete
FROM readings GROUP BY received
"""

LAYER_ROW_COUNTS = f"""
SELECT 'bronze_devices' AS layer, count(*) AS rows FROM devices
UNION ALL SELECT 'bronze_readings', count(*) FROM readings
UNION ALL SELECT 'cleaned', count(*) FROM ({DISTINCT_READINGS})
UNION ALL SELECT 'silver', count(*) FROM ({SILVER})
UNION ALL SELECT 'gold', count(*) FROM ({GOLD})
"""

AREA_LABEL_VARIANTS = """
WITH a AS (SELECT area, count(*) AS listings, lower(trim(area)) AS label FROM devices
           WHERE area IS NOT NULL GROUP BY area)
SELECT label, area, listings FROM a
WHERE label IN (SELECT label FROM a GROUP BY label HAVING count(*) >= 2)
"""

DEVICE_SILENCE_GAPS = """
WITH d AS (SELECT DISTINCT device, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day FROM readings
           WHERE device IS NOT NULL AND "timestamp" IS NOT NULL),
g AS (SELECT device, day AS last_day, lead(day) OVER (PARTITION BY device ORDER BY day) AS next_day FROM d)
SELECT device, last_day, next_day, CAST(coalesce(next_day, (SELECT max(day) FROM d) + 1) - last_day - 1 AS INTEGER) AS silent_days
FROM g WHERE coalesce(next_day, (SELECT max(day) FROM d) + 1) - last_day - 1 >= 7
"""

AREA_MONTH_COVERAGE = f"""
WITH listed AS (SELECT DISTINCT code, area FROM devices WHERE code IS NOT NULL),
m AS (SELECT DISTINCT device, {_month('"timestamp"')} AS month FROM readings
      WHERE device IS NOT NULL AND "timestamp" IS NOT NULL),
r AS (SELECT l.area, m.month, count(*) AS reporting FROM m JOIN listed l ON m.device = l.code GROUP BY 1, 2),
c AS (SELECT area, count(*) AS catalogued FROM listed GROUP BY area)
SELECT r.area, r.month, c.catalogued, r.reporting, r.reporting / c.catalogued AS share
FROM r JOIN c ON r.area IS NOT DISTINCT FROM c.area
"""

# Records of landing lines: a line's object, or each object of its top-level
# array; (source_file, line_no, idx) names one record.
_RECORDS = """
SELECT received, source_file, line_no, idx, rec FROM (
  SELECT received, source_file, line_no, 0 AS idx, line AS rec FROM landing_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
  UNION ALL
  SELECT received, source_file, line_no, idx, json_extract(line, '$[' || idx || ']')::VARCHAR AS rec
  FROM (SELECT *, unnest(range(CAST(json_array_length(line) AS BIGINT))) AS idx FROM landing_lines
        WHERE json_valid(line) AND json_type(line) = 'ARRAY')
)
"""

_VALID_LINES = """
SELECT received, source_file, line_no FROM landing_lines
WHERE json_valid(line) AND (json_type(line) = 'OBJECT' OR (json_type(line) = 'ARRAY'
      AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(range(CAST(json_array_length(line) AS BIGINT))) AS i)
                      WHERE json_type(line, '$[' || i || ']') <> 'OBJECT')))
"""

INVALID_TIMESTAMP_LINES = f"""
SELECT received, source_file, line_no, raw_timestamp FROM (
  SELECT r.received, r.source_file, r.line_no,
         json_extract_string(rec, '$.timestamp') AS raw_timestamp,
         json_type(rec, '$.timestamp') AS t
  FROM ({_RECORDS}) r SEMI JOIN ({_VALID_LINES}) v USING (source_file, line_no)
)
WHERE t IS NOT NULL AND t <> 'NULL'
  AND NOT (t IN ('BIGINT', 'UBIGINT'))
  AND NOT coalesce(
        regexp_full_match(raw_timestamp,
          '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?')
        AND try_strptime(substr(raw_timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false)
"""

UNKNOWN_FIELD_REPORT = f"""
SELECT field, count(*) AS records, count(DISTINCT source_file) AS files
FROM (SELECT DISTINCT r.source_file, r.line_no, r.idx, unnest(json_keys(rec)) AS field
      FROM ({_RECORDS}) r SEMI JOIN ({_VALID_LINES}) v USING (source_file, line_no))
WHERE field NOT IN ('device', 'timestamp', 'CO2_level', 'humidity', 'temperature')
GROUP BY field
"""

GOLD_BY_AREA_YEAR_MONTH = f"""
SELECT area, year, month, {_fmt('avg_CO2_level')} AS avg_CO2_level, {_fmt('avg_humidity')} AS avg_humidity,
       {_fmt('avg_temperature')} AS avg_temperature
FROM ({MEANS_BY_AREA_YEAR_MONTH})
"""

LATE_DELIVERY_REVISIONS = f"""
WITH c AS (
  SELECT device, "timestamp", CO2_level, humidity, temperature,
         min(received) <= last_day(CAST("timestamp" AT TIME ZONE 'UTC' AS DATE)) AS known
  FROM readings WHERE "timestamp" IS NOT NULL
  GROUP BY device, "timestamp", CO2_level, humidity, temperature
)
SELECT d.area, {_year('c."timestamp"')} AS year, {_month('c."timestamp"')} AS month,
       count(*) FILTER (known) AS rows_at_close, count(*) AS rows_final,
       avg(CAST(CO2_level AS DOUBLE)) FILTER (known) AS at_close_CO2_level,
       avg(CAST(CO2_level AS DOUBLE)) AS final_CO2_level,
       avg(CAST(humidity AS DOUBLE)) FILTER (known) AS at_close_humidity,
       avg(CAST(humidity AS DOUBLE)) AS final_humidity,
       avg(CAST(temperature AS DOUBLE)) FILTER (known) AS at_close_temperature,
       avg(CAST(temperature AS DOUBLE)) AS final_temperature
FROM c JOIN devices d ON c.device = d.code GROUP BY 1, 2, 3
"""


def _peer_means(x: str) -> str:
    others = "(PARTITION BY area, year, month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)"
    return f"s_{x} / nullif(n_{x}, 0) AS own_{x}, sum(s_{x}) OVER {others} / nullif(sum(n_{x}) OVER {others}, 0) AS peers_{x}"


SENSOR_PEER_COMPARISON = f"""
WITH t AS (
  SELECT d.code, d.area, {_year('c."timestamp"')} AS year, {_month('c."timestamp"')} AS month, count(*) AS readings,
         count(*) FILTER (isfinite(CO2_level)) AS n_CO2_level,
         sum(CAST(CO2_level AS DOUBLE)) FILTER (isfinite(CO2_level)) AS s_CO2_level,
         count(*) FILTER (isfinite(humidity)) AS n_humidity,
         sum(CAST(humidity AS DOUBLE)) FILTER (isfinite(humidity)) AS s_humidity,
         count(*) FILTER (isfinite(temperature)) AS n_temperature,
         sum(CAST(temperature AS DOUBLE)) FILTER (isfinite(temperature)) AS s_temperature
  FROM ({DISTINCT_READINGS}) c
  JOIN (SELECT DISTINCT code, area FROM devices WHERE area IS NOT NULL) d ON c.device = d.code
  WHERE c."timestamp" IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT code, area, year, month, readings, {_peer_means('CO2_level')}, {_peer_means('humidity')}, {_peer_means('temperature')}
FROM t
"""

#: SQL statement of each stored-table job, by query name.
STUCK_SENSORS = """
WITH vals AS (
  SELECT DISTINCT device, 'CO2_level' AS measure, "timestamp" AS ts, CO2_level + 0.0::FLOAT AS value FROM readings
  UNION SELECT DISTINCT device, 'humidity', "timestamp", humidity + 0.0::FLOAT FROM readings
  UNION SELECT DISTINCT device, 'temperature', "timestamp", temperature + 0.0::FLOAT FROM readings
), times AS (
  SELECT device, measure, ts, min(value) AS value, count(*) = 1 AS single FROM vals
  WHERE device IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
), marked AS (
  SELECT *, coalesce(single AND lag(single) OVER w AND value = lag(value) OVER w, false) AS same
  FROM times WINDOW w AS (PARTITION BY device, measure ORDER BY ts)
), runs AS (
  SELECT *, count(*) FILTER (NOT same) OVER (PARTITION BY device, measure ORDER BY ts) AS run FROM marked
)
SELECT device, measure, min(ts) AS started_at, max(ts) AS ended_at, min(value) AS value, count(*) AS times
FROM runs GROUP BY device, measure, run HAVING count(*) > 1
"""

DELIVERY_OUTCOMES = """
WITH marked AS (
  SELECT *, coalesce(device, "timestamp"::VARCHAR, CO2_level::VARCHAR, humidity::VARCHAR, temperature::VARCHAR) IS NULL AS nothing,
         row_number() OVER (PARTITION BY device, "timestamp", CO2_level, humidity, temperature ORDER BY received, source_file) = 1 AS first,
         device IS NOT NULL AND device IN (SELECT code FROM devices WHERE code IS NOT NULL) AS known
  FROM readings
)
SELECT received, source_file, count(*) AS rows, count(*) FILTER (nothing) AS unreadable,
       count(*) FILTER (NOT nothing AND NOT first) AS repeats,
       count(*) FILTER (NOT nothing AND first AND NOT known) AS unknown_device,
       count(*) FILTER (NOT nothing AND first AND known) AS used
FROM marked GROUP BY received, source_file
"""

_FINITE_VALUES = f"""
SELECT device, "timestamp" AS ts, measure, value::DOUBLE AS value
FROM (UNPIVOT ({DISTINCT_READINGS}) ON CO2_level, humidity, temperature INTO NAME measure VALUE value)
WHERE device IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
"""

HOURLY_SERIES = f"""
WITH vals AS ({_FINITE_VALUES}), known AS (
  SELECT device, measure, floor(epoch(ts) / 3600)::BIGINT AS h, avg(value) AS value FROM vals GROUP BY ALL
), gaps AS (
  SELECT *, lead(h) OVER w AS next_h, lead(value) OVER w AS next_value FROM known WINDOW w AS (PARTITION BY device, measure ORDER BY h)
), steps AS (
  SELECT *, unnest(range(0, CASE WHEN next_h - h <= 7 THEN next_h - h ELSE 1 END)) AS step FROM gaps
), points AS (
  SELECT device, h + step AS h, measure, CASE WHEN step = 0 THEN value ELSE value + (next_value - value) * step / (next_h - h) END AS value FROM steps
), counts AS (
  SELECT device, floor(epoch("timestamp") / 3600)::BIGINT AS h, count(*) AS readings FROM ({DISTINCT_READINGS})
  WHERE device IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
), wide AS (
  SELECT device, h, max(value) FILTER (measure = 'CO2_level') AS CO2_level, max(value) FILTER (measure = 'humidity') AS humidity,
         max(value) FILTER (measure = 'temperature') AS temperature
  FROM points GROUP BY device, h
)
SELECT device, to_timestamp(h * 3600) AS hour, coalesce(readings, 0) AS readings, CO2_level, humidity, temperature
FROM counts FULL JOIN wide USING (device, h)
"""

DEVICE_SHIFT_POINTS = f"""
WITH vals AS ({_FINITE_VALUES}), offsets AS (
  SELECT device, measure, ts, value - avg(value) OVER (PARTITION BY measure, date_trunc('month', ts AT TIME ZONE 'UTC')) AS off FROM vals
), devices_all AS (
  SELECT device, measure, count(*) AS n, avg(off) AS mean, stddev_pop(off) AS s FROM offsets GROUP BY ALL
), sums AS (
  SELECT device, measure, ts, count(*) AS k, sum(off - mean) AS c FROM offsets JOIN devices_all USING (device, measure) GROUP BY ALL
), splits AS (
  SELECT device, measure, ts, sum(k) OVER w AS n_before, sum(c) OVER w AS c FROM sums
  WINDOW w AS (PARTITION BY device, measure ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), weighed AS (
  SELECT *, -c / (n - n_before) - c / n_before AS shift, n_before * (n - n_before) * abs(shift) AS weight
  FROM splits JOIN devices_all USING (device, measure) WHERE n_before > 0 AND s >= 1e-6
), best AS (
  SELECT * FROM weighed QUALIFY weight >= max(weight) OVER (PARTITION BY device, measure) * (1 - 1e-9)
)
SELECT device, measure, ts AS shifted_at, n_before::BIGINT AS n_before, (n - n_before)::BIGINT AS n_after, shift, weight / (s * n ** 1.5) AS score
FROM best QUALIFY row_number() OVER (PARTITION BY device, measure ORDER BY ts) = 1
"""

BY_QUERY = {
    "derive_month": READINGS_WITH_MONTH,
    "align_join_key": READINGS_KEYED_BY_CODE,
    "dedupe_readings": DISTINCT_READINGS,
    "clean_readings": CLEANED_READINGS,
    "drop_incomplete": COMPLETE_READINGS,
    "format_measures": FORMATTED_READINGS,
    "join_devices_readings": READING_DEVICE_PAIRS,
    "project_silver": PAIRS_NARROWED,
    "silver_layer": SILVER,
    "gold_layer": GOLD,
    "avg_by_area_month": MEANS_BY_AREA_MONTH,
    "avg_by_area_year_month": MEANS_BY_AREA_YEAR_MONTH,
    "avg_by_type_month": MEANS_BY_TYPE_MONTH,
    "avg_by_customer_month": MEANS_BY_CUSTOMER_MONTH,
    "avg_by_device_month": MEANS_BY_DEVICE_MONTH,
    "sink_parquet": READINGS_COPY,
    "sink_partitioned": GOLD_READ_FROM_FOLDERS,
    "read_partitioned_slice": SILVER_SLICE_INDUSTRIAL_APRIL,
    "unknown_device_readings": UNKNOWN_DEVICE_READINGS,
    "idle_devices": IDLE_DEVICES,
    "duplicate_device_codes": DUPLICATE_DEVICE_CODES,
    "conflicting_readings": CONFLICTING_READINGS,
    "retransmission_summary": RETRANSMISSION_SUMMARY,
    "resent_readings": RESENT_READINGS,
    "late_readings": LATE_READINGS,
    "incomplete_readings_report": INCOMPLETE_READINGS_REPORT,
    "layer_row_counts": LAYER_ROW_COUNTS,
    "invalid_timestamp_lines": INVALID_TIMESTAMP_LINES,
    "area_label_variants": AREA_LABEL_VARIANTS,
    "device_silence_gaps": DEVICE_SILENCE_GAPS,
    "area_month_coverage": AREA_MONTH_COVERAGE,
    "unknown_field_report": UNKNOWN_FIELD_REPORT,
    "gold_by_area_year_month_formatted": GOLD_BY_AREA_YEAR_MONTH,
    "late_delivery_revisions": LATE_DELIVERY_REVISIONS,
    "sensor_peer_comparison": SENSOR_PEER_COMPARISON,
    "stuck_sensors": STUCK_SENSORS,
    "delivery_outcomes": DELIVERY_OUTCOMES,
    "hourly_series": HOURLY_SERIES,
    "device_shift_points": DEVICE_SHIFT_POINTS,
}
