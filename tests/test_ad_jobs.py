"""Ad jobs against independent SQL statements, and the rejects partition law."""

from __future__ import annotations

import pytest

from shopflow.plans import ad_sql as Q
from shopflow.plans import ads as A
from oracle import assert_same, duck_rows

CASES = [
    ("decode_ad_messages", A.decode_ad_messages, Q.DECODE_AD_MESSAGES_SQL),
    ("ad_message_rejects", A.ad_message_rejects, Q.AD_MESSAGE_REJECTS_SQL),
    ("ad_click_flag", A.ad_click_flag, Q.AD_CLICK_FLAG_SQL),
    ("ad_new_user_flag", A.ad_new_user_flag, Q.AD_NEW_USER_FLAG_SQL),
    ("ad_new_user_first_event", A.ad_new_user_first_event, Q.AD_NEW_USER_FIRST_EVENT_SQL),
    ("ad_metrics_daily", A.ad_metrics_daily, Q.AD_METRICS_DAILY_SQL),
    ("ad_reach_daily", A.ad_reach_daily, Q.AD_REACH_DAILY_SQL),
    ("ad_reach_monthly_from_daily", A.ad_reach_monthly_from_daily, Q.AD_REACH_MONTHLY_FROM_DAILY_SQL),
    ("ad_metrics_ingest_job", A.ad_metrics_ingest_job, Q.AD_METRICS_INGEST_JOB_SQL),
    ("ad_reach_by_source_daily", A.ad_reach_by_source_daily, Q.AD_REACH_BY_SOURCE_DAILY_SQL),
    ("normalize_ad_log", A.normalize_ad_log, Q.NORMALIZE_AD_LOG_SELECT_SQL),
    ("widen_ad_log", A.widen_ad_log, Q.WIDEN_AD_LOG_SQL),
    ("ad_wide_json_lines", A.ad_wide_json_lines, Q.WIDEN_AD_LOG_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


def test_rejects_and_accepted_partition_the_lines(spark, sf_dir):
    from shopflow.sources.tables import read_table

    total = read_table(spark, sf_dir, "ad_log").count()
    accepted = A.decode_ad_messages(spark, sf_dir).count()
    rejects = A.ad_message_rejects(spark, sf_dir)
    assert rejects.where("error IS NULL").count() == 0
    assert accepted + rejects.count() == total
    assert rejects.count() == duck_rows(sf_dir, Q.AD_MESSAGE_REJECTS_COUNT_SQL)[1][0][0]
