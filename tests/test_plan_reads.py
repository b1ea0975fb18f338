"""Reports that look along each key's history read their largest table once."""

import os
import re

import pytest

from perkline.plans import jobs


@pytest.fixture()
def static_plans(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.debug.maxToStringFields": "1000"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("report,table", [
    ("card_errors", "status_changes"), ("partner_user_snapshot", "user_events"),
    ("partner_card_holders", "card_adds"), ("retry_funnel", "card_adds"), ("card_add_episodes", "card_adds"),
    ("card_ownership_overlaps", "card_ownership"), ("user_timeline", "transactions"),
])
def test_reads_its_table_once(static_plans, data_dir, report, table):
    df = getattr(jobs, report)(static_plans, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(rf"FileScan parquet .*/{table}\.parquet", plan)) == 1
