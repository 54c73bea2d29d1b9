"""Order and change-capture jobs against independent SQL statements."""

from __future__ import annotations

import json

import pytest

from shopflow.operators.history import column_names, row_history, versions_in_spans
from shopflow.plans import cdc as K
from shopflow.plans import order_sql as Q
from shopflow.plans import orders as O
from oracle import assert_same

CASES = [
    ("decode_order_cells", O.decode_order_cells, Q.DECODE_ORDER_CELLS_SQL),
    ("widen_orders", O.widen_orders, Q.WIDEN_ORDERS_SQL),
    ("expand_order_grains", O.expand_order_grains, Q.EXPAND_ORDER_GRAINS_SQL),
    ("payment_totals", O.payment_totals, Q.PAYMENT_TOTALS_SQL),
    ("merchant_totals", O.merchant_totals, Q.MERCHANT_TOTALS_SQL),
    ("order_period_totals", O.order_period_totals, Q.ORDER_PERIOD_TOTALS_SQL),
    ("order_totals_job", O.order_totals_job, Q.ORDER_TOTALS_JOB_SQL),
    ("cdc_decode_messages", K.cdc_decode_messages, Q.CDC_DECODE_MESSAGES_SQL),
    ("cdc_rejected_messages", K.cdc_rejected_messages, Q.CDC_REJECTED_MESSAGES_SQL),
    ("cdc_cell_operations", K.cdc_cell_operations, Q.CDC_CELL_OPERATIONS_SQL),
    ("changelog_order_totals", K.changelog_order_totals, Q.CHANGELOG_ORDER_TOTALS_SQL),
    ("binlog_change_capture_job", K.binlog_change_capture_job, Q.BINLOG_CHANGE_CAPTURE_JOB_SQL),
    ("cdc_replica_compaction", K.cdc_replica_compaction, Q.CDC_REPLICA_SYNC_JOB_SQL),
    ("replica_row_history", K.replica_row_history, Q.REPLICA_ROW_HISTORY_SQL),
    ("replica_delete_by_key", K.replica_delete_by_key, Q.REPLICA_DELETE_BY_KEY_SQL),
    ("binlog_order_totals", K.binlog_order_totals, Q.BINLOG_ORDER_TOTALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


def test_json_scan_round_trips_cells(spark, sf_dir):
    from shopflow.sources.tables import read_table

    scanned = {r.row_key: json.loads(r.json) for r in O.order_replica_json_scan(spark, sf_dir).collect()}
    source = read_table(spark, sf_dir, "order_replica").collect()
    assert len(scanned) == len(source)
    for row in source:
        cells = {k: v for k, v in (row.cells or {}).items() if v is not None}
        assert scanned[row.row_key] == cells


def test_current_versions_are_the_replica(spark, sf_dir):
    current = K.replica_row_history(spark, sf_dir).where("is_current").select("table_name", "row_key", "cells")
    assert_same(current, sf_dir, Q.CDC_REPLICA_SYNC_JOB_SQL)


def test_row_history_does_not_depend_on_where_the_log_is_cut(spark, sf_dir):
    changes = K.cdc_decode_messages(spark, sf_dir).where("target_table = 'mysql.shop.orders'").persist()
    names = column_names(changes)
    whole, cut = (sorted(map(str, row_history(versions_in_spans(changes, names, size), names).collect())) for size in (1 << 40, 1000))
    assert whole == cut != []
