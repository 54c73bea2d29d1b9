"""Cross-check SQL (DuckDB dialect) for the order and change-capture jobs, over the raw tables."""

# Decoded, widened orders of a replica relation named ``replica_rows(row_key, cells)``.
WIDE_ORDERS = r"""
wide AS (
  SELECT row_key,
    cells['orderId'] AS order_id, cells['userId'] AS user_id, cells['merchantId'] AS merchant_id,
    cells['commodityId'] AS commodity_id, cells['payMethod'] AS pay_method,
    CASE WHEN regexp_full_match(trim(cells['orderAmount']), '[+-]?[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(cells['orderAmount']) AS DECIMAL(18,2)) END AS order_amount,
    CASE WHEN regexp_full_match(trim(cells['benefitAmount']), '[+-]?[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(cells['benefitAmount']) AS DECIMAL(18,2)) END AS benefit_amount,
    CASE WHEN regexp_full_match(trim(cells['voucherAmount']), '[+-]?[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(cells['voucherAmount']) AS DECIMAL(18,2)) END AS voucher_amount,
    CASE WHEN regexp_full_match(trim(cells['payAmount']), '[+-]?[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(cells['payAmount']) AS DECIMAL(18,2)) END AS pay_amount,
    CASE WHEN regexp_full_match(trim(cells['activityNum']), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(cells['activityNum']) AS INTEGER) END AS activity_num,
    CASE WHEN regexp_full_match(cells['createTime'], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
         THEN TRY_CAST(cells['createTime'] AS TIMESTAMP) END AS create_time,
    CASE WHEN regexp_full_match(cells['payTime'], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
         THEN TRY_CAST(cells['payTime'] AS TIMESTAMP) END AS pay_time
  FROM replica_rows
), dated AS (
  SELECT *, strftime(create_time, '%Y-%m-%d') AS day, strftime(create_time, '%Y-%m') AS month,
         strftime(create_time, '%Y') AS year
  FROM wide
), grains AS (
  SELECT d.*, g.grain, CASE g.grain WHEN 'day' THEN day WHEN 'month' THEN month ELSE year END AS period
  FROM dated d, (VALUES ('day'), ('month'), ('year')) g(grain)
  WHERE create_time IS NOT NULL
)
"""

_REPLICA = "WITH replica_rows AS (SELECT row_key, cells FROM order_replica),\n"

DECODE_ORDER_CELLS_SQL = _REPLICA + WIDE_ORDERS + r"""
SELECT row_key, order_id, user_id, merchant_id, commodity_id, pay_method, order_amount,
       benefit_amount, voucher_amount, pay_amount, activity_num, create_time, pay_time
FROM wide
"""

WIDEN_ORDERS_SQL = _REPLICA + WIDE_ORDERS + r"""
SELECT row_key, order_id, user_id, merchant_id, commodity_id, pay_method, order_amount,
       benefit_amount, voucher_amount, pay_amount, activity_num, create_time, pay_time,
       day, month, year
FROM dated
"""

EXPAND_ORDER_GRAINS_SQL = _REPLICA + WIDE_ORDERS + r"""
SELECT row_key, grain, period, pay_method, merchant_id, pay_amount FROM grains
"""

PAYMENT_TOTALS_SQL = _REPLICA + WIDE_ORDERS + r"""
SELECT pay_method, grain, period, CAST(sum(pay_amount) AS DECIMAL(28,2)) AS pay_amount,
       CAST(count(*) AS BIGINT) AS order_count
FROM grains GROUP BY pay_method, grain, period
"""

MERCHANT_TOTALS_SQL = _REPLICA + WIDE_ORDERS + r"""
SELECT merchant_id, grain, period, CAST(sum(pay_amount) AS DECIMAL(28,2)) AS pay_amount,
       CAST(count(*) AS BIGINT) AS order_count
FROM grains GROUP BY merchant_id, grain, period
"""

ORDER_PERIOD_TOTALS_SQL = _REPLICA + WIDE_ORDERS + r"""
SELECT grain, period, CAST(sum(pay_amount) AS DECIMAL(28,2)) AS pay_amount,
       CAST(count(*) AS BIGINT) AS order_count
FROM grains GROUP BY grain, period
"""

ORDER_TOTALS_JOB_SQL = _REPLICA + WIDE_ORDERS + r"""
SELECT 'pay_method' AS dimension, pay_method AS dim_value, grain, period,
       CAST(sum(pay_amount) AS DECIMAL(28,2)) AS pay_amount, CAST(count(*) AS BIGINT) AS order_count
FROM grains GROUP BY pay_method, grain, period
UNION ALL
SELECT 'merchant_id', merchant_id, grain, period,
       CAST(sum(pay_amount) AS DECIMAL(28,2)), CAST(count(*) AS BIGINT)
FROM grains GROUP BY merchant_id, grain, period
"""

# Change messages decoded; reason null for usable ones.
_DECODED_CHANGES = r"""
msgs AS (
  SELECT value, try(json(value)) AS j0 FROM change_log
), msgs2 AS (
  SELECT value, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM msgs
), msgs3 AS (
  SELECT value, j, json_extract(j, '$.columnValueList') AS lst,
         json_extract_string(j, '$.eventType') AS event_type
  FROM msgs2
), decoded AS (
  SELECT value,
    json_extract_string(j, '$.logFileName') AS log_file_name,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.logFileOffset'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.logFileOffset') AS BIGINT) END AS log_file_offset,
    'mysql.' || json_extract_string(j, '$.dbName') || '.' || json_extract_string(j, '$.tableName') AS target_table,
    event_type,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS execute_time,
    CASE WHEN json_type(lst) = 'ARRAY' THEN
      [{'column_name': json_extract_string(e, '$.columnName'),
        'column_value': json_extract_string(e, '$.columnValue'),
        'is_valid': TRY_CAST(json_extract(e, '$.isValid') AS BOOLEAN)}
       FOR e IN CAST(json_extract(lst, '$[*]') AS JSON[])] END AS columns,
    CASE WHEN j IS NULL OR json_type(lst) IS DISTINCT FROM 'ARRAY' THEN 'malformed'
         WHEN event_type IS NULL OR event_type NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unknown_event_type'
         WHEN json_array_length(lst) = 0 THEN 'empty_columns' END AS reason
  FROM msgs3
), accepted AS (
  SELECT log_file_name, log_file_offset, target_table, event_type, execute_time,
         columns[1].column_value AS row_key, columns
  FROM decoded WHERE reason IS NULL
)
"""

CDC_DECODE_MESSAGES_SQL = "WITH " + _DECODED_CHANGES + "SELECT * FROM accepted"

CDC_REJECTED_MESSAGES_SQL = "WITH " + _DECODED_CHANGES + \
    "SELECT value, reason FROM decoded WHERE reason IS NOT NULL"

_CELL_OPS = r"""
, ops AS (
  SELECT 'PUT' AS op, target_table AS table_name, row_key, c.column_name, c.column_value,
         log_file_name, log_file_offset
  FROM (SELECT *, unnest(columns) AS c FROM accepted WHERE event_type IN ('INSERT', 'UPDATE'))
  WHERE event_type = 'INSERT' OR coalesce(c.is_valid, false)
  UNION ALL
  SELECT 'DELETE', target_table, row_key, '', NULL, log_file_name, log_file_offset
  FROM accepted WHERE event_type = 'DELETE'
)
"""

CDC_CELL_OPERATIONS_SQL = "WITH " + _DECODED_CHANGES + _CELL_OPS + "SELECT * FROM ops"

# Replica by ranking each cell's writes and each row's deletes by log position.
_REPLICA_FROM_CHANGES = "WITH " + _DECODED_CHANGES + _CELL_OPS + r"""
, last_put AS (
  SELECT table_name, row_key, column_name, column_value, log_file_name, log_file_offset,
         row_number() OVER (PARTITION BY table_name, row_key, column_name
                            ORDER BY log_file_name DESC, log_file_offset DESC) AS rn
  FROM ops WHERE op = 'PUT'
), last_del AS (
  SELECT table_name, row_key, max((log_file_name, log_file_offset)) AS pos
  FROM ops WHERE op = 'DELETE' GROUP BY table_name, row_key
), live AS (
  SELECT p.* FROM last_put p LEFT JOIN last_del d USING (table_name, row_key)
  WHERE p.rn = 1 AND (d.pos IS NULL OR (p.log_file_name, p.log_file_offset) > d.pos)
), replica AS (
  SELECT table_name, row_key, map_from_entries(list((column_name, column_value) ORDER BY column_name)) AS cells
  FROM live GROUP BY table_name, row_key
)
"""

CHANGELOG_ORDER_TOTALS_SQL = _REPLICA_FROM_CHANGES + \
    ", replica_rows AS (SELECT row_key, cells FROM replica WHERE table_name = 'mysql.shop.orders'),\n" + \
    WIDE_ORDERS + r"""
SELECT pay_method, grain, period, CAST(sum(pay_amount) AS DECIMAL(28,2)) AS pay_amount,
       CAST(count(*) AS BIGINT) AS order_count
FROM grains GROUP BY pay_method, grain, period
"""

BINLOG_CHANGE_CAPTURE_JOB_SQL = r"""
SELECT log_file_name, log_file_offset, CAST(r.idx - 1 AS INTEGER) AS row_index, db_name, table_name,
       event_type, execute_time,
       [{'column_name': c.name, 'column_value': c.value, 'is_valid': c.updated}
        FOR c IN CASE WHEN event_type = 'DELETE' THEN r.row.before ELSE r.row.after END] AS columns
FROM binlog_entries b,
     LATERAL (SELECT unnest(b.rows) AS row, generate_subscripts(b.rows, 1) AS idx) r
WHERE entry_type = 'ROWDATA'
"""

CDC_REPLICA_SYNC_JOB_SQL = _REPLICA_FROM_CHANGES + "SELECT table_name, row_key, cells FROM replica"

# The same chain fed from the binlog: one change per changed row, as published.
_BINLOG_ACCEPTED = r"""
changes AS (
  SELECT log_file_name, log_file_offset, 'mysql.' || db_name || '.' || table_name AS target_table,
         event_type, execute_time,
         [{'column_name': c.name, 'column_value': c.value, 'is_valid': c.updated}
          FOR c IN CASE WHEN event_type = 'DELETE' THEN r.row.before ELSE r.row.after END] AS columns
  FROM binlog_entries b, LATERAL (SELECT unnest(b.rows) AS row) r
  WHERE entry_type = 'ROWDATA'
), accepted AS (
  SELECT log_file_name, log_file_offset, target_table, event_type, execute_time,
         columns[1].column_value AS row_key, columns
  FROM changes
  WHERE event_type IN ('INSERT', 'UPDATE', 'DELETE') AND len(columns) > 0
)
"""

BINLOG_ORDER_TOTALS_SQL = ("WITH " + _BINLOG_ACCEPTED + _CELL_OPS + _REPLICA_FROM_CHANGES.split(_CELL_OPS, 1)[1]
                           + ", replica_rows AS (SELECT row_key, cells FROM replica WHERE table_name = 'mysql.shop.orders'),\n"
                           + WIDE_ORDERS + r"""
SELECT pay_method, grain, period, CAST(sum(pay_amount) AS DECIMAL(28,2)) AS pay_amount,
       CAST(count(*) AS BIGINT) AS order_count
FROM grains GROUP BY pay_method, grain, period
""")

# Replica rows of changes before March 2024 whose key no later DELETE names.
REPLICA_DELETE_BY_KEY_SQL = (
    "WITH " + _DECODED_CHANGES.replace("accepted AS", "every_change AS")
    + ", accepted AS (SELECT * FROM every_change WHERE execute_time < 1709251200000)"
    + _CELL_OPS + _REPLICA_FROM_CHANGES.split(_CELL_OPS, 1)[1] + r"""
SELECT table_name, row_key, cells FROM replica r
WHERE NOT EXISTS (SELECT 1 FROM every_change c
                  WHERE c.event_type = 'DELETE' AND c.execute_time >= 1709251200000
                    AND c.target_table = r.table_name AND c.row_key IS NOT DISTINCT FROM r.row_key)
""")

# Each version's cells by looking up, per column, the last write since the last delete.
REPLICA_ROW_HISTORY_SQL = "WITH " + _DECODED_CHANGES + _CELL_OPS + r"""
, events AS (
  SELECT DISTINCT target_table AS table_name, row_key, log_file_name, log_file_offset, event_type, execute_time
  FROM accepted
  WHERE event_type <> 'UPDATE' OR len(list_filter(columns, lambda c: coalesce(c.is_valid, false))) > 0
), spans AS (
  SELECT *, lead(execute_time) OVER w AS next_time, row_number() OVER w = count(*) OVER (PARTITION BY table_name, row_key) AS is_last,
         coalesce(max(CASE WHEN event_type = 'DELETE' THEN (log_file_name, log_file_offset) END) OVER w, ('', 0)) AS deleted_at
  FROM events WINDOW w AS (PARTITION BY table_name, row_key ORDER BY log_file_name, log_file_offset)
), cells AS (
  SELECT s.table_name, s.row_key, s.log_file_name, s.log_file_offset, p.column_name,
         arg_max({'v': p.column_value}, (p.log_file_name, p.log_file_offset)).v AS column_value
  FROM spans s JOIN ops p ON p.op = 'PUT' AND p.table_name = s.table_name AND p.row_key IS NOT DISTINCT FROM s.row_key
    AND (p.log_file_name, p.log_file_offset) <= (s.log_file_name, s.log_file_offset)
    AND (p.log_file_name, p.log_file_offset) > s.deleted_at
  WHERE s.event_type <> 'DELETE' GROUP BY ALL
), whole AS (
  SELECT table_name, row_key, log_file_name, log_file_offset,
         map_from_entries(list((column_name, column_value) ORDER BY column_name)) AS cells
  FROM cells GROUP BY ALL
)
SELECT s.table_name, s.row_key, s.log_file_name, s.log_file_offset, w.cells, epoch_ms(s.execute_time) AS valid_from,
       epoch_ms(s.next_time) AS valid_to, s.is_last AS is_current
FROM spans s JOIN whole w ON w.table_name = s.table_name AND w.row_key IS NOT DISTINCT FROM s.row_key
  AND w.log_file_name = s.log_file_name AND w.log_file_offset = s.log_file_offset
WHERE s.event_type <> 'DELETE'
"""
