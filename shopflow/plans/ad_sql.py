"""Cross-check SQL (DuckDB dialect) for the ad jobs over the raw ``ad_log`` and ``ad_user_history``.

Reach is stated as exact distinct counts, which the sketches must equal while
a group holds at most 16,384 distinct ids.
"""

_TIME = r"""
CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{3}}[+-][0-9]{{4}}')
     THEN TRY_CAST(regexp_replace({t}, '^(.{{23}})([+-][0-9]{{2}})([0-9]{{2}})$', '\1\2:\3') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
     WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{3}}CST')
     THEN TRY_CAST(regexp_replace({t}, '^(.{{19}}):([0-9]{{3}})CST$', '\1.\2+08:00') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
END"""

# Every ad line with its parsed payload; ``ok`` marks accepted lines.
AD_LINES_CTE = r"""
WITH l1 AS (
  SELECT value, try(json(value)) AS e0 FROM ad_log
), l2 AS (
  SELECT value, CASE WHEN json_type(e0) = 'OBJECT' THEN e0 END AS e FROM l1
), l3 AS (
  SELECT value, e, json_extract_string(e, '$.message') AS mt FROM l2
), l4 AS (
  SELECT *, try(json(mt)) AS m0 FROM l3
), l5 AS (
  SELECT *, CASE WHEN json_type(m0) = 'OBJECT' THEN m0 END AS m FROM l4
), parsed AS (
  SELECT value, m,
    coalesce(json_extract_string(m, '$.user_id'), json_extract_string(m, '$.userId')) AS user_id,
    coalesce(""" + _TIME.format(t="json_extract_string(m, '$.timestamp')") + ", " + \
    _TIME.format(t="json_extract_string(m, '$.timeStamp')") + r""") AS event_time,
    json_extract_string(m, '$.click_user_id') AS click_raw,
    json_extract_string(m, '$.t_id') AS t_id_text,
    json_extract_string(m, '$.corpurin') AS corpurin_text
  FROM l5
), ads AS (
  SELECT event_time, user_id,
         CASE WHEN regexp_matches(click_raw, '\S') THEN click_raw END AS click_user_id,
         CASE WHEN regexp_full_match(t_id_text, '-?[0-9]+') THEN TRY_CAST(t_id_text AS BIGINT) END AS t_id,
         CASE WHEN regexp_full_match(corpurin_text, '-?[0-9]+') THEN TRY_CAST(corpurin_text AS BIGINT) END AS corpurin,
         coalesce(json_extract_string(m, '$.ad_campaign'), json_extract_string(m, '$.ad_compaign')) AS ad_campaign,
         json_extract_string(m, '$.ad_media') AS ad_media,
         coalesce(json_extract_string(m, '$.ad_source'), json_extract_string(m, '$.ad_sources')) AS ad_source,
         json_extract_string(m, '$.city') AS city,
         json_extract_string(m, '$.device_type') AS device_type,
         json_extract_string(m, '$.host') AS host
  FROM parsed WHERE m IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
), known AS (
  SELECT DISTINCT user_id FROM ad_user_history WHERE user_id IS NOT NULL
), flagged AS (
  SELECT a.*, CAST(k.user_id IS NULL AS INTEGER) AS is_new,
         CAST(coalesce(regexp_matches(a.click_user_id, '\S'), false) AS INTEGER) AS click_cnt,
         strftime(a.event_time + INTERVAL 8 HOUR, '%Y-%m-%d') AS day
  FROM ads a LEFT JOIN known k ON a.user_id = k.user_id
)
"""

DECODE_AD_MESSAGES_SQL = AD_LINES_CTE + "SELECT * FROM ads"

AD_MESSAGE_REJECTS_COUNT_SQL = AD_LINES_CTE + \
    "SELECT count(*) FROM parsed WHERE m IS NULL OR user_id IS NULL OR event_time IS NULL"

AD_CLICK_FLAG_SQL = AD_LINES_CTE + r"""
SELECT event_time, user_id, click_user_id, t_id, corpurin, ad_campaign, ad_media, ad_source, city,
       device_type, host, click_cnt
FROM flagged
"""

AD_NEW_USER_FLAG_SQL = AD_LINES_CTE + r"""
SELECT event_time, user_id, click_user_id, t_id, corpurin, ad_campaign, ad_media, ad_source, city,
       device_type, host, is_new
FROM flagged
"""

AD_NEW_USER_FIRST_EVENT_SQL = AD_LINES_CTE + r"""
SELECT user_id, min(event_time) AS first_event_time, CAST(count(*) AS BIGINT) AS events,
       CAST(max(is_new) AS INTEGER) AS is_new
FROM flagged GROUP BY user_id
"""

AD_METRICS_DAILY_SQL = AD_LINES_CTE + r"""
SELECT day, ad_campaign, ad_media, ad_source, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(click_cnt) AS BIGINT) AS click_cnt, CAST(sum(is_new) AS BIGINT) AS new_cnt
FROM flagged GROUP BY day, ad_campaign, ad_media, ad_source
"""

AD_REACH_DAILY_SQL = AD_LINES_CTE + r"""
SELECT day, ad_campaign,
       CAST(count(DISTINCT nullif(user_id, '')) AS DOUBLE) AS uv,
       CAST(count(DISTINCT nullif(click_user_id, '')) AS DOUBLE) AS click_uv
FROM flagged GROUP BY day, ad_campaign
"""

AD_REACH_MONTHLY_FROM_DAILY_SQL = AD_LINES_CTE + r"""
SELECT substr(day, 1, 7) AS month, ad_campaign,
       CAST(count(DISTINCT nullif(user_id, '')) AS DOUBLE) AS uv,
       CAST(count(DISTINCT nullif(click_user_id, '')) AS DOUBLE) AS click_uv
FROM flagged GROUP BY substr(day, 1, 7), ad_campaign
"""

AD_METRICS_INGEST_JOB_SQL = AD_LINES_CTE + r"""
SELECT day, t_id, corpurin, ad_campaign, ad_media, ad_source, city, device_type, host,
       CAST(count(*) AS BIGINT) AS events, CAST(sum(click_cnt) AS BIGINT) AS click_cnt,
       CAST(sum(is_new) AS BIGINT) AS new_cnt,
       CAST(count(DISTINCT nullif(user_id, '')) AS DOUBLE) AS uv,
       CAST(count(DISTINCT nullif(click_user_id, '')) AS DOUBLE) AS click_uv
FROM flagged GROUP BY day, t_id, corpurin, ad_campaign, ad_media, ad_source, city, device_type, host
"""

AD_EVENT_ENRICHMENT_JOB_SQL = AD_LINES_CTE + r"""
SELECT event_time, user_id, click_user_id, t_id, corpurin, ad_campaign, ad_media, ad_source, city,
       device_type, host, is_new, click_cnt
FROM flagged
"""

# Flat records: text defaults to '' and t_id to 0.
NORMALIZE_AD_LOG_SQL = AD_LINES_CTE + r"""
, flat AS (
  SELECT coalesce(json_extract_string(m, '$.ad_campaign'), json_extract_string(m, '$.ad_compaign'), '') AS ad_campaign,
         coalesce(json_extract_string(m, '$.ad_media'), '') AS ad_media,
         coalesce(json_extract_string(m, '$.ad_source'), json_extract_string(m, '$.ad_sources'), '') AS ad_source,
         coalesce(json_extract_string(m, '$.city'), '') AS city,
         coalesce(json_extract_string(m, '$.corpurin'), '') AS corpurin,
         coalesce(json_extract_string(m, '$.device_type'), '') AS device_type,
         coalesce(json_extract_string(m, '$.host'), '') AS host,
         coalesce(CASE WHEN regexp_full_match(json_extract_string(m, '$.t_id'), '-?[0-9]+')
                       THEN TRY_CAST(json_extract_string(m, '$.t_id') AS INTEGER) END, 0) AS t_id,
         coalesce(json_extract_string(m, '$.timestamp'), json_extract_string(m, '$.timeStamp'), '') AS timestamp,
         coalesce(json_extract_string(m, '$.user_id'), json_extract_string(m, '$.userId'), '') AS user_id,
         coalesce(json_extract_string(m, '$.click_user_id'), '') AS click_user_id
  FROM parsed WHERE m IS NOT NULL
), wide AS (
  SELECT *, """ + _TIME.format(t="timestamp") + r""" AS t FROM flat
)
"""

NORMALIZE_AD_LOG_SELECT_SQL = NORMALIZE_AD_LOG_SQL + "SELECT * EXCLUDE (t) FROM wide"

WIDEN_AD_LOG_SQL = NORMALIZE_AD_LOG_SQL + r"""
SELECT * EXCLUDE (t), strftime(t + INTERVAL 8 HOUR, '%Y-%m-%d') AS year_month_day,
       strftime(t + INTERVAL 8 HOUR, '%Y-%m') AS year_month, strftime(t + INTERVAL 8 HOUR, '%Y') AS year
FROM wide
"""

# Rejected lines with the decoder's reasons, first that applies.
AD_MESSAGE_REJECTS_SQL = AD_LINES_CTE + r"""
, judged AS (
  SELECT l5.value,
    CASE WHEN l5.e IS NULL THEN 'line is not a JSON object'
         WHEN l5.mt IS NULL THEN 'message is missing'
         WHEN l5.m IS NULL THEN 'message is not a JSON object'
         WHEN coalesce(json_extract_string(l5.m, '$.user_id'), json_extract_string(l5.m, '$.userId')) IS NULL
           THEN 'user id is missing'
         WHEN coalesce(json_extract_string(l5.m, '$.timestamp'), json_extract_string(l5.m, '$.timeStamp')) IS NULL
           THEN 'time is missing'
         WHEN coalesce(""" + _TIME.format(t="json_extract_string(l5.m, '$.timestamp')") + ", " + \
    _TIME.format(t="json_extract_string(l5.m, '$.timeStamp')") + r""") IS NULL
           THEN 'time is in neither known format' END AS error
  FROM l5
)
SELECT value, error FROM judged WHERE error IS NOT NULL
"""

AD_REACH_BY_SOURCE_DAILY_SQL = AD_LINES_CTE + r"""
SELECT day, ad_source, ad_media,
       CAST(count(DISTINCT nullif(user_id, '')) AS DOUBLE) AS uv,
       CAST(count(DISTINCT nullif(click_user_id, '')) AS DOUBLE) AS click_uv
FROM flagged GROUP BY day, ad_source, ad_media
"""
