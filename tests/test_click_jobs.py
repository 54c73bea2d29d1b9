"""Click jobs against independent SQL statements of the same results."""

from __future__ import annotations

import pytest

from shopflow.plans import click_sql as Q
from shopflow.plans import clicks as C
from oracle import assert_same

CASES = [
    ("decode_click_messages", C.decode_click_messages, Q.DECODE_CLICK_MESSAGES_SQL),
    ("click_message_rejects", C.click_message_rejects, Q.CLICK_MESSAGE_REJECTS_SQL),
    ("widen_clicks", C.widen, Q.WIDEN_CLICKS_SQL),
    ("expand_click_grains", C.expand_click_grains, Q.EXPAND_CLICK_GRAINS_SQL),
    ("visit_flags", C.visit_flags, Q.VISIT_FLAGS_SQL),
    ("channel_pv_uv", C.channel_pv_uv, Q.CHANNEL_PV_UV_SQL),
    ("channel_freshness", C.channel_freshness, Q.CHANNEL_FRESHNESS_SQL),
    ("channel_freshness_by_visit", C.channel_freshness_by_visit, Q.CHANNEL_FRESHNESS_BY_VISIT_SQL),
    ("channel_area", C.channel_area, Q.CHANNEL_AREA_SQL),
    ("channel_area_by_visit", C.channel_area_by_visit, Q.CHANNEL_AREA_BY_VISIT_SQL),
    ("channel_network", C.channel_network, Q.CHANNEL_NETWORK_SQL),
    ("channel_browser", C.channel_browser, Q.CHANNEL_BROWSER_SQL),
    ("channel_source_metrics", C.channel_source_metrics, Q.CHANNEL_SOURCE_METRICS_SQL),
    ("channel_hot", C.channel_hot, Q.CHANNEL_HOT_SQL),
    ("hot_channels_top10", C.hot_channels_top10, Q.HOT_CHANNELS_TOP10_SQL),
    ("channel_window_deltas", C.channel_window_deltas, Q.CHANNEL_WINDOW_DELTAS_SQL),
    ("user_visit_history", C.user_visit_history, Q.USER_VISIT_HISTORY_SQL),
    ("keyed_lookup_last_visit", C.keyed_lookup_last_visit, Q.KEYED_LOOKUP_LAST_VISIT_SQL),
    ("visit_flags_resume", C.visit_flags_resume, Q.VISIT_FLAGS_RESUME_SQL),
    ("channel_counters_accumulate", C.channel_counters_accumulate, Q.CHANNEL_COUNTERS_ACCUMULATE_SQL),
    ("user_history_upsert", C.user_history_upsert, Q.USER_HISTORY_UPSERT_SQL),
    ("channel_metrics_from_history", C.channel_metrics_from_history, Q.CHANNEL_METRICS_FROM_HISTORY_SQL),
    ("channel_retention_cohorts", C.channel_retention_cohorts, Q.CHANNEL_RETENTION_COHORTS_SQL),
    ("channel_order_attribution", C.channel_order_attribution, Q.CHANNEL_ORDER_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
