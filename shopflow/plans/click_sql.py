"""Cross-check SQL (DuckDB dialect) for the click jobs, over the raw ``click_log`` table.

These state each result a second, independent way -- window ``lag`` for flags
and ``count(DISTINCT ...)`` for unique visitors -- and the tests compare the
Spark jobs with them.
"""

from shopflow.plans.order_sql import WIDE_ORDERS

# Decoded valid clicks with UTC+8 periods; shared prefix of every statement below.
VALID_CLICKS_CTE = r"""
WITH env AS (
  SELECT record_id, try(json(value)) AS e FROM click_log
), env2 AS (
  SELECT record_id, CASE WHEN json_type(e) = 'OBJECT' THEN e END AS e FROM env
), msg AS (
  SELECT record_id, e,
         json_extract_string(e, '$.message') AS m_text,
         json_extract_string(e, '$.timestamp') AS ts_text,
         json_extract_string(e, '$.count') AS count_text
  FROM env2
), msg2 AS (
  SELECT *, try(json(m_text)) AS m0 FROM msg
), msg3 AS (
  SELECT *, CASE WHEN json_type(m0) = 'OBJECT' THEN m0 END AS m FROM msg2
), parsed AS (
  SELECT record_id, m,
    CASE WHEN regexp_full_match(ts_text, '-?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS ts,
    CASE WHEN regexp_full_match(count_text, '-?[0-9]+') THEN TRY_CAST(count_text AS INTEGER) END AS cnt,
    CASE WHEN regexp_full_match(json_extract_string(m, '$.channelID'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(m, '$.channelID') AS BIGINT) END AS channel_id,
    CASE WHEN regexp_full_match(json_extract_string(m, '$.userID'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(m, '$.userID') AS BIGINT) END AS user_id
  FROM msg3
), valid AS (
  SELECT record_id, epoch_ms(ts) AS event_time, epoch_ms(ts) + INTERVAL 8 HOUR AS local_time,
         coalesce(cnt, 1) AS count, channel_id, user_id,
         json_extract_string(m, '$.country') AS country,
         json_extract_string(m, '$.province') AS province,
         json_extract_string(m, '$.city') AS city,
         json_extract_string(m, '$.network') AS network,
         json_extract_string(m, '$.source') AS source,
         json_extract_string(m, '$.browserType') AS browser_type
  FROM parsed
  WHERE m IS NOT NULL AND ts IS NOT NULL AND abs(ts) <= 253402300799999
    AND channel_id IS NOT NULL AND user_id IS NOT NULL
), grains AS (
  SELECT v.*, g.grain,
         CASE g.grain WHEN 'hour' THEN strftime(local_time, '%Y%m%d%H')
                      WHEN 'day' THEN strftime(local_time, '%Y%m%d')
                      ELSE strftime(local_time, '%Y%m') END AS period
  FROM valid v, (VALUES ('hour'), ('day'), ('month')) g(grain)
)
"""

# Flags by window lag over (user, channel) in (event_time, record_id) order.
VISIT_FLAGS_SQL = VALID_CLICKS_CTE + r"""
, lagged AS (
  SELECT *, lag(local_time) OVER (PARTITION BY user_id, channel_id
                                  ORDER BY event_time, record_id) AS prev_local
  FROM valid
)
SELECT record_id, user_id, channel_id, event_time,
       CAST(prev_local IS NULL AS INTEGER) AS is_new,
       CAST(prev_local IS NULL OR strftime(local_time, '%Y%m%d%H') > strftime(prev_local, '%Y%m%d%H') AS INTEGER) AS is_hour_new,
       CAST(prev_local IS NULL OR strftime(local_time, '%Y%m%d') > strftime(prev_local, '%Y%m%d') AS INTEGER) AS is_day_new,
       CAST(prev_local IS NULL OR strftime(local_time, '%Y%m') > strftime(prev_local, '%Y%m') AS INTEGER) AS is_month_new
FROM lagged
"""

# Unique visitors as distinct users; new and old users from each pair's first period.
CHANNEL_USERS_CTE = VALID_CLICKS_CTE + r"""
, firsts AS (
  SELECT g.*, min(local_time) OVER (PARTITION BY user_id, channel_id) AS first_local FROM grains g
), g2 AS (
  SELECT *, CASE grain WHEN 'hour' THEN strftime(first_local, '%Y%m%d%H')
                       WHEN 'day' THEN strftime(first_local, '%Y%m%d')
                       ELSE strftime(first_local, '%Y%m') END AS first_period
  FROM firsts
)
"""

CHANNEL_PV_UV_SQL = CHANNEL_USERS_CTE + r"""
SELECT channel_id, grain, period, CAST(sum(count) AS BIGINT) AS pv,
       CAST(count(DISTINCT user_id) AS BIGINT) AS uv
FROM g2 GROUP BY channel_id, grain, period
"""

CHANNEL_FRESHNESS_SQL = CHANNEL_USERS_CTE + r"""
SELECT channel_id, grain, period,
       CAST(count(DISTINCT user_id) FILTER (WHERE first_period = period) AS BIGINT) AS new_count,
       CAST(count(DISTINCT user_id) FILTER (WHERE first_period < period) AS BIGINT) AS old_count
FROM g2 GROUP BY channel_id, grain, period
"""

# Visits: the first visit of a (user, channel, period) is new, the rest repeat.
CHANNEL_FRESHNESS_BY_VISIT_SQL = VALID_CLICKS_CTE + r"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, channel_id, grain, period
                               ORDER BY event_time, record_id) AS rn
  FROM grains
)
SELECT channel_id, grain, period,
       CAST(count(*) FILTER (WHERE rn = 1) AS BIGINT) AS new_count,
       CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) AS old_count
FROM ranked GROUP BY channel_id, grain, period
"""


def _by_dim_sql(dim_expr: str, dim: str) -> str:
    """First-touch split: a user's period counts under the dimension value of their first visit in it."""
    return VALID_CLICKS_CTE + rf"""
, d AS (
  SELECT *, {dim_expr} AS {dim},
         row_number() OVER (PARTITION BY user_id, channel_id, grain, period
                            ORDER BY event_time, record_id) AS rn,
         min(local_time) OVER (PARTITION BY user_id, channel_id) AS first_local
  FROM grains
), d2 AS (
  SELECT *, CASE grain WHEN 'hour' THEN strftime(first_local, '%Y%m%d%H')
                       WHEN 'day' THEN strftime(first_local, '%Y%m%d')
                       ELSE strftime(first_local, '%Y%m') END AS first_period
  FROM d
)
SELECT channel_id, {dim}, grain, period,
       CAST(sum(count) AS BIGINT) AS pv,
       CAST(count(*) FILTER (WHERE rn = 1) AS BIGINT) AS uv,
       CAST(count(*) FILTER (WHERE rn = 1 AND first_period = period) AS BIGINT) AS new_count,
       CAST(count(*) FILTER (WHERE rn = 1 AND first_period < period) AS BIGINT) AS old_count
FROM d2 GROUP BY channel_id, {dim}, grain, period
"""


CHANNEL_AREA_SQL = _by_dim_sql("concat_ws('', country, city)", "address")
CHANNEL_NETWORK_SQL = _by_dim_sql("network", "network")
CHANNEL_BROWSER_SQL = _by_dim_sql("browser_type", "browser_type")
CHANNEL_SOURCE_METRICS_SQL = _by_dim_sql("source", "source")

CHANNEL_AREA_BY_VISIT_SQL = VALID_CLICKS_CTE + r"""
, d AS (
  SELECT *, concat_ws('', country, province, city) AS address,
         row_number() OVER (PARTITION BY user_id, channel_id, grain, period
                            ORDER BY event_time, record_id) AS rn
  FROM grains
)
SELECT channel_id, address, grain, period,
       CAST(count(*) AS BIGINT) AS pv,
       CAST(count(*) FILTER (WHERE rn = 1) AS BIGINT) AS uv,
       CAST(count(*) FILTER (WHERE rn = 1) AS BIGINT) AS new_count,
       CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) AS old_count
FROM d GROUP BY channel_id, address, grain, period
"""

CHANNEL_HOT_SQL = VALID_CLICKS_CTE + r"""
SELECT channel_id, CAST(sum(count) AS BIGINT) AS visited FROM valid GROUP BY channel_id
"""

HOT_CHANNELS_TOP10_SQL = VALID_CLICKS_CTE + r"""
, hot AS (SELECT channel_id, CAST(sum(count) AS BIGINT) AS visited FROM valid GROUP BY channel_id)
SELECT CAST(row_number() OVER (ORDER BY visited DESC, channel_id) AS INTEGER) AS rank, channel_id, visited
FROM hot ORDER BY visited DESC, channel_id LIMIT 10
"""

USER_VISIT_HISTORY_SQL = VALID_CLICKS_CTE + r"""
SELECT user_id, channel_id, max(event_time) AS last_visited_time, CAST(count(*) AS BIGINT) AS visits
FROM valid GROUP BY user_id, channel_id
"""

# Window deltas: a click is new when it is the first of its pair, day-new when first in its UTC+8 day.
CHANNEL_WINDOW_DELTAS_SQL = VALID_CLICKS_CTE + r"""
, f AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, channel_id ORDER BY event_time, record_id) AS rn_pair,
         row_number() OVER (PARTITION BY user_id, channel_id, strftime(local_time, '%Y%m%d')
                            ORDER BY event_time, record_id) AS rn_day,
         epoch_ms(CAST(floor(epoch_ms(event_time) / 3000) AS BIGINT) * 3000) AS window_start
  FROM valid
)
SELECT channel_id, window_start, window_start + INTERVAL 3 SECOND AS window_end,
       CAST(sum(count) AS BIGINT) AS pv,
       CAST(count(*) FILTER (WHERE rn_pair = 1) AS BIGINT) AS new_users,
       CAST(count(*) FILTER (WHERE rn_day = 1) AS BIGINT) AS day_uv
FROM f GROUP BY channel_id, window_start
"""

KEYED_LOOKUP_LAST_VISIT_SQL = VALID_CLICKS_CTE + r"""
, stored AS (
  SELECT user_id, channel_id, max(event_time) AS last_visited_time FROM valid
  WHERE event_time < TIMESTAMP '2024-03-01 00:00:00' GROUP BY user_id, channel_id
)
SELECT v.record_id, v.user_id, v.channel_id, s.last_visited_time
FROM valid v LEFT JOIN stored s USING (user_id, channel_id)
WHERE v.event_time >= TIMESTAMP '2024-03-01 00:00:00'
"""

VISIT_FLAGS_RESUME_SQL = (
    "SELECT * FROM (" + VISIT_FLAGS_SQL.strip() + ") f "
    "WHERE event_time >= TIMESTAMP '2024-03-01 00:00:00'")

CHANNEL_COUNTERS_ACCUMULATE_SQL = CHANNEL_PV_UV_SQL
USER_HISTORY_UPSERT_SQL = USER_VISIT_HISTORY_SQL

# Arrival order: compare with the greatest event time among earlier record ids of the pair.
VISIT_FLAGS_STREAM_SQL = VALID_CLICKS_CTE + r"""
, arrived AS (
  SELECT *, max(local_time) OVER (PARTITION BY user_id, channel_id ORDER BY record_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_local
  FROM valid
)
SELECT record_id, user_id, channel_id, event_time,
       CAST(prev_local IS NULL AS INTEGER) AS is_new,
       CAST(prev_local IS NULL OR strftime(local_time, '%Y%m%d%H') > strftime(prev_local, '%Y%m%d%H') AS INTEGER) AS is_hour_new,
       CAST(prev_local IS NULL OR strftime(local_time, '%Y%m%d') > strftime(prev_local, '%Y%m%d') AS INTEGER) AS is_day_new,
       CAST(prev_local IS NULL OR strftime(local_time, '%Y%m') > strftime(prev_local, '%Y%m') AS INTEGER) AS is_month_new
FROM arrived
"""

CLICK_CHANNEL_METRICS_JOB_SQL = VALID_CLICKS_CTE + r"""
, arrived AS (
  SELECT *, max(local_time) OVER (PARTITION BY user_id, channel_id ORDER BY record_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_local
  FROM valid
), g AS (
  SELECT a.channel_id, a.count, gr.grain, CAST(a.prev_local IS NULL AS INTEGER) AS is_new,
         CASE gr.grain WHEN 'hour' THEN strftime(a.local_time, '%Y%m%d%H')
                       WHEN 'day' THEN strftime(a.local_time, '%Y%m%d')
                       ELSE strftime(a.local_time, '%Y%m') END AS period,
         CASE gr.grain WHEN 'hour' THEN strftime(a.prev_local, '%Y%m%d%H')
                       WHEN 'day' THEN strftime(a.prev_local, '%Y%m%d')
                       ELSE strftime(a.prev_local, '%Y%m') END AS prev_period
  FROM arrived a, (VALUES ('hour'), ('day'), ('month')) gr(grain)
), f AS (
  SELECT *, CAST(prev_period IS NULL OR period > prev_period AS INTEGER) AS flag FROM g
)
SELECT channel_id, grain, period, CAST(sum(count) AS BIGINT) AS pv, CAST(sum(flag) AS BIGINT) AS uv,
       CAST(sum(is_new) AS BIGINT) AS new_count,
       CAST(count(*) FILTER (WHERE is_new = 0 AND flag = 1) AS BIGINT) AS old_count
FROM f GROUP BY channel_id, grain, period
"""

# Every record with its decode result; the reasons are the decoder's own texts.
_ALL_CLICKS_CTE = VALID_CLICKS_CTE.replace("\n), valid AS (", r"""
), judged AS (
  SELECT p.record_id, p.m, p.ts, p.cnt, p.channel_id, p.user_id, c.value,
    CASE WHEN e.e IS NULL THEN 'envelope is not a JSON object'
         WHEN json_extract_string(e.e, '$.message') IS NULL THEN 'message is missing'
         WHEN p.m IS NULL THEN 'message is not a JSON object'
         WHEN p.ts IS NULL THEN 'timestamp is missing or not an integer'
         WHEN abs(p.ts) > 253402300799999 THEN 'timestamp is out of range'
         WHEN p.channel_id IS NULL THEN 'channelID is missing or not an integer'
         WHEN p.user_id IS NULL THEN 'userID is missing or not an integer' END AS error
  FROM parsed p JOIN env2 e USING (record_id) JOIN click_log c USING (record_id)
), valid AS (""", 1)

DECODE_CLICK_MESSAGES_SQL = _ALL_CLICKS_CTE + r"""
SELECT j.record_id,
       CASE WHEN j.error IS NULL THEN epoch_ms(j.ts) END AS event_time,
       CASE WHEN j.error IS NULL THEN coalesce(j.cnt, 1) END AS count,
       CASE WHEN j.error IS NULL THEN j.channel_id END AS channel_id,
       CASE WHEN j.error IS NULL THEN j.user_id END AS user_id,
       CASE WHEN j.error IS NULL AND regexp_full_match(json_extract_string(j.m, '$.categoryID'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(j.m, '$.categoryID') AS BIGINT) END AS category_id,
       CASE WHEN j.error IS NULL AND regexp_full_match(json_extract_string(j.m, '$.produceID'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(j.m, '$.produceID') AS BIGINT) END AS product_id,
       CASE WHEN j.error IS NULL THEN json_extract_string(j.m, '$.country') END AS country,
       CASE WHEN j.error IS NULL THEN json_extract_string(j.m, '$.province') END AS province,
       CASE WHEN j.error IS NULL THEN json_extract_string(j.m, '$.city') END AS city,
       CASE WHEN j.error IS NULL THEN json_extract_string(j.m, '$.network') END AS network,
       CASE WHEN j.error IS NULL THEN json_extract_string(j.m, '$.source') END AS source,
       CASE WHEN j.error IS NULL THEN json_extract_string(j.m, '$.browserType') END AS browser_type,
       CASE WHEN j.error IS NULL AND regexp_full_match(json_extract_string(j.m, '$.entryTime'), '-?[0-9]+')
             AND abs(TRY_CAST(json_extract_string(j.m, '$.entryTime') AS BIGINT)) <= 253402300799999
            THEN epoch_ms(TRY_CAST(json_extract_string(j.m, '$.entryTime') AS BIGINT)) END AS entry_time,
       CASE WHEN j.error IS NULL AND regexp_full_match(json_extract_string(j.m, '$.leaveTime'), '-?[0-9]+')
             AND abs(TRY_CAST(json_extract_string(j.m, '$.leaveTime') AS BIGINT)) <= 253402300799999
            THEN epoch_ms(TRY_CAST(json_extract_string(j.m, '$.leaveTime') AS BIGINT)) END AS leave_time,
       j.error
FROM judged j
"""

CLICK_MESSAGE_REJECTS_SQL = _ALL_CLICKS_CTE + r"""
SELECT record_id, value, error FROM judged WHERE error IS NOT NULL
"""

WIDEN_CLICKS_SQL = VALID_CLICKS_CTE + r"""
SELECT record_id, event_time, count, channel_id, user_id, concat_ws('', country, city) AS address,
       network, browser_type, source, strftime(local_time, '%Y%m%d%H') AS hour,
       strftime(local_time, '%Y%m%d') AS day, strftime(local_time, '%Y%m') AS month
FROM valid
"""

EXPAND_CLICK_GRAINS_SQL = VALID_CLICKS_CTE + r"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, channel_id, grain, period
                               ORDER BY event_time, record_id) AS rn,
         row_number() OVER (PARTITION BY user_id, channel_id, grain ORDER BY event_time, record_id) AS rn_pair
  FROM grains
)
SELECT record_id, grain, period, channel_id, user_id, count,
       CAST(rn_pair = 1 AS INTEGER) AS is_new, CAST(rn = 1 AS INTEGER) AS is_period_new
FROM ranked
"""

# Totals over all clicks: what an earlier and a later run must add up to.
CHANNEL_METRICS_FROM_HISTORY_SQL = CHANNEL_USERS_CTE + r"""
SELECT channel_id, grain, period, CAST(sum(count) AS BIGINT) AS pv, CAST(count(DISTINCT user_id) AS BIGINT) AS uv,
       CAST(count(DISTINCT user_id) FILTER (WHERE first_period = period) AS BIGINT) AS new_count,
       CAST(count(DISTINCT user_id) FILTER (WHERE first_period < period) AS BIGINT) AS old_count
FROM g2 GROUP BY channel_id, grain, period
"""

CHANNEL_RETENTION_COHORTS_SQL = CHANNEL_USERS_CTE + r"""
, months AS (SELECT * FROM g2 WHERE grain = 'month'), cohorts AS (
  SELECT channel_id, first_period, count(DISTINCT user_id) AS cohort_users FROM months GROUP BY ALL
)
SELECT channel_id, first_period AS cohort_month, period AS active_month,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(any_value(cohort_users) AS BIGINT) AS cohort_users
FROM months JOIN cohorts USING (channel_id, first_period) GROUP BY channel_id, first_period, period
"""

CHANNEL_ORDER_ATTRIBUTION_SQL = VALID_CLICKS_CTE + ", replica_rows AS (SELECT row_key, cells FROM order_replica),\n" \
    + WIDE_ORDERS.replace("grains AS", "order_grains AS") + r"""
, credited AS (
  SELECT o.row_key, any_value(o.day) AS day, any_value(o.pay_amount) AS pay_amount,
         arg_max(v.channel_id, (v.event_time, v.record_id)) AS channel_id
  FROM dated o LEFT JOIN valid v
    ON CAST(v.user_id AS VARCHAR) = o.user_id AND v.event_time <= o.create_time - INTERVAL 8 HOUR
  WHERE o.create_time IS NOT NULL GROUP BY o.row_key
)
SELECT channel_id, day, CAST(count(*) AS BIGINT) AS order_count, CAST(sum(pay_amount) AS DECIMAL(28,2)) AS pay_amount
FROM credited GROUP BY channel_id, day
"""
