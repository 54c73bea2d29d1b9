"""Cross-check SQL (DuckDB dialect) for page-visit, config-flag and telemetry jobs.

Running counts and previous readings are stated by brute force (correlated
counts, plain ``lag``), independent of the bucketed Spark plans.
"""

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

VISITS_CTE = r"""
WITH p AS (
  SELECT try(json(value)) AS j0 FROM page_visit_log
), p2 AS (
  SELECT CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM p
), v AS (
  SELECT json_extract_string(j, '$.uid') AS uid, json_extract_string(j, '$.pageId') AS page_id,
         json_extract_string(j, '$.timestamp') AS t
  FROM p2 WHERE j IS NOT NULL
), visits AS (
  SELECT uid, page_id, epoch_ms(TRY_CAST(t AS BIGINT)) AS event_time,
         strftime(epoch_ms(TRY_CAST(t AS BIGINT)) + INTERVAL 8 HOUR, '%Y%m%d') AS date
  FROM v
  WHERE uid IS NOT NULL AND page_id IS NOT NULL AND regexp_full_match(t, '[0-9]+')
    AND TRY_CAST(t AS BIGINT) <= 253402300799999
), f AS (
  SELECT update_id, received_ms, string_split(value, '=') AS parts FROM flag_log
), updates AS (
  SELECT update_id, epoch_ms(received_ms) AS effective_at,
         regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS key,
         regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS flag
  FROM f WHERE len(parts) = 2
), flags AS (
  SELECT * FROM updates WHERE key <> '' AND flag <> ''
)
"""

DECODE_PAGE_VISITS_SQL = VISITS_CTE + "SELECT uid, page_id, event_time, date FROM visits"

PAGE_RUNNING_UV_SQL = VISITS_CTE + r"""
SELECT v.date, v.page_id, v.uid, v.event_time,
       (SELECT CAST(count(DISTINCT w.uid) AS BIGINT) FROM visits w
        WHERE w.date = v.date AND w.page_id = v.page_id AND w.event_time <= v.event_time) AS uv
FROM visits v
"""

DECODE_FLAG_UPDATES_SQL = VISITS_CTE + "SELECT update_id, effective_at, key, flag FROM flags"

FLAG_FILTER_LATEST_SQL = VISITS_CTE + r"""
, latest AS (
  SELECT key, arg_max(flag, (effective_at, update_id)) AS flag FROM flags GROUP BY key
)
SELECT v.uid, v.page_id, v.event_time, v.uid || '被处理了' AS result
FROM visits v JOIN latest l ON v.uid = l.key WHERE l.flag = '1'
"""

FLAG_FILTER_JOB_SQL = VISITS_CTE + r"""
, numbered AS (SELECT *, row_number() OVER () AS rid FROM visits
), in_force AS (
  SELECT n.rid, arg_max(f.flag, (f.effective_at, f.update_id)) AS flag
  FROM numbered n JOIN flags f ON f.key = n.uid AND f.effective_at <= n.event_time
  GROUP BY n.rid
)
SELECT n.uid, n.page_id, n.event_time, n.uid || '被处理了' AS result
FROM numbered n JOIN in_force i USING (rid) WHERE i.flag = '1'
"""

PAGE_UV_RUNNING_JOB_SQL = VISITS_CTE + r"""
SELECT date, page_id, CAST(count(DISTINCT uid) AS BIGINT) AS uv FROM visits GROUP BY date, page_id
"""

TELEMETRY_CTE = r"""
WITH o AS (
  SELECT try(json(value)) AS j0 FROM odometer_log
), o2 AS (
  SELECT CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM o
), r AS (
  SELECT json_extract_string(j, '$.driverId') AS driver_id, json_extract_string(j, '$.cityCode') AS city_code,
         json_extract_string(j, '$.totalMileage') AS mt, json_extract_string(j, '$.timestamp') AS tt
  FROM o2 WHERE j IS NOT NULL
), readings AS (
  SELECT driver_id, city_code, TRY_CAST(mt AS DOUBLE) AS total_mileage,
         epoch_ms(TRY_CAST(tt AS BIGINT)) AS event_time
  FROM r
  WHERE coalesce(driver_id, '') <> '' AND regexp_full_match(mt, '""" + _NUMBER + r"""')
    AND isfinite(TRY_CAST(mt AS DOUBLE))
    AND regexp_full_match(tt, '-?[0-9]+') AND abs(TRY_CAST(tt AS BIGINT)) <= 253402300799999
), s AS (
  SELECT update_id, received_ms, try(json(value)) AS j FROM speed_limit_log
), s2 AS (
  SELECT update_id, received_ms, CAST(json_extract(j, '$[*]') AS JSON[]) AS elems
  FROM s WHERE json_type(j) = 'ARRAY'
), s3 AS (
  SELECT update_id, received_ms, unnest(elems) AS e, generate_subscripts(elems, 1) - 1 AS position FROM s2
), limits AS (
  SELECT update_id, CAST(position AS INTEGER) AS position, epoch_ms(received_ms) AS effective_at,
         json_extract_string(e, '$.cityCode') AS city_code,
         TRY_CAST(json_extract_string(e, '$.speedLimit') AS DOUBLE) AS speed_limit
  FROM s3
  WHERE json_type(e) = 'OBJECT' AND json_extract_string(e, '$.cityCode') IS NOT NULL
    AND regexp_full_match(json_extract_string(e, '$.speedLimit'), '""" + _NUMBER + r"""')
), numbered AS (
  SELECT *, row_number() OVER () AS rid FROM readings
), limit_pick AS (
  SELECT n.rid, arg_max(l.speed_limit, (l.effective_at, l.update_id, l.position)) AS speed_limit
  FROM numbered n JOIN limits l ON l.city_code = n.city_code AND l.effective_at <= n.event_time
  GROUP BY n.rid
), with_limits AS (
  SELECT n.driver_id, n.event_time, n.city_code, n.total_mileage, p.speed_limit
  FROM numbered n LEFT JOIN limit_pick p USING (rid)
), m AS (
  SELECT string_split(value, ',') AS parts FROM mileage_log
), m2 AS (
  SELECT regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS driver_id,
         regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS mileage_text,
         regexp_replace(parts[3], '^\s+|\s+$', '', 'g') AS ts_text
  FROM m WHERE len(parts) = 3
), mileage AS (
  SELECT driver_id, TRY_CAST(mileage_text AS DOUBLE) AS current_mileage,
         epoch_ms(TRY_CAST(ts_text AS BIGINT)) AS event_time
  FROM m2
  WHERE driver_id <> '' AND regexp_full_match(mileage_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(ts_text, '[+-]?[0-9]+') AND abs(TRY_CAST(ts_text AS BIGINT)) <= 253402300799999
)
"""

DECODE_ODOMETER_UPLOADS_SQL = TELEMETRY_CTE + \
    "SELECT driver_id, city_code, total_mileage, event_time FROM readings"

DECODE_SPEED_LIMIT_UPDATES_SQL = TELEMETRY_CTE + \
    "SELECT update_id, position, effective_at, city_code, speed_limit FROM limits"

DECODE_MILEAGE_LINES_SQL = TELEMETRY_CTE + "SELECT driver_id, current_mileage, event_time FROM mileage"

SPEED_LIMIT_ASOF_SQL = TELEMETRY_CTE + \
    "SELECT driver_id, event_time, city_code, total_mileage, speed_limit FROM with_limits"

OVERSPEED_ALERTS_SQL = TELEMETRY_CTE + r"""
, lagged AS (
  SELECT *, lag(event_time) OVER w AS prev_time, lag(total_mileage) OVER w AS prev_mileage
  FROM with_limits WINDOW w AS (PARTITION BY driver_id ORDER BY event_time, total_mileage)
), sped AS (
  SELECT *, CAST(floor((epoch_ms(event_time) - epoch_ms(prev_time)) / 1000) AS BIGINT) AS secs FROM lagged
)
SELECT driver_id, event_time, city_code, (total_mileage - prev_mileage) / secs AS speed, speed_limit
FROM sped
WHERE secs > 0 AND speed_limit IS NOT NULL AND (total_mileage - prev_mileage) / secs > speed_limit
"""

MILEAGE_WINDOWS_SQL = TELEMETRY_CTE + r"""
, w AS (
  SELECT *, epoch_ms(CAST(floor(epoch_ms(event_time) / 5000) AS BIGINT) * 5000) AS window_start FROM mileage
)
SELECT driver_id, window_start, window_start + INTERVAL 5 SECOND AS window_end,
       sum(current_mileage) AS mileage, CAST(count(*) AS BIGINT) AS readings
FROM w GROUP BY driver_id, window_start
"""

# The streaming alert job ends with the same alerts as the batch statement.
OVERSPEED_ALERT_JOB_SQL = OVERSPEED_ALERTS_SQL
MILEAGE_WINDOW_JOB_SQL = MILEAGE_WINDOWS_SQL

PRODUCT_TABLE_SINK_JOB_SQL = "SELECT name, brand, price FROM product_rows"
