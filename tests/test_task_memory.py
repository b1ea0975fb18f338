"""Reports with many sorts in a row keep each task small: fixed shuffle partitions, and no input worked out repeatedly."""

import datetime as dt
import re

import pytest

from perkline import session
from perkline.operators import events
from perkline.plans import jobs
from tests.sources import add, card, txn, ue, write_sources

T = dt.datetime


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_sources(
        spark, str(tmp_path_factory.mktemp("sources")), user_events=[ue(1, T(2024, 1, 1), "CREATED")], loyalty_cards=[card(1)],
        card_adds=[add(1, 1, T(2024, 1, 2), "SUCCESS")], transactions=[txn(1, 1, T(2024, 1, 4))])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", ["plan_status_history", "plan_status_snapshot", "plan_registrations_daily"])
def test_plan_statuses_are_not_merged_into_few_tasks(spark, folder, report):
    assert "REPARTITION_BY_NUM" in _plan(getattr(jobs, report)(spark, folder))


def test_large_inputs_are_dealt_to_more_tasks(spark, folder, monkeypatch):
    adds = jobs.stage_card_adds(spark, folder)
    assert events.deal_out(adds, "user_id").rdd.getNumPartitions() == 4
    monkeypatch.setattr(events, "INPUT_BYTES_OF_TASK", 100)
    assert events.deal_out(adds, "user_id").rdd.getNumPartitions() > 20


def test_daily_plan_registrations_use_more_tasks_for_large_inputs(spark, folder, monkeypatch):
    monkeypatch.setattr(events, "INPUT_BYTES_OF_TASK", 100)
    dealt = re.findall(r"hashpartitioning\(user_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", _plan(jobs.plan_registrations_daily(spark, folder)))
    assert dealt and min(map(int, dealt)) > 20


@pytest.mark.parametrize("given, used", [("64MB", 16 << 20), ("8m", "8m")])
def test_reports_merge_little_data_for_one_task(spark, folder, given, used):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, given)
        jobs.card_holders_running(spark, folder)
        assert spark.conf.get(size) == str(used)
    finally:
        spark.conf.set(size, before)


def test_reports_shuffle_large_sources_into_more_parts(spark, folder, monkeypatch):
    monkeypatch.setattr(session, "INPUT_BYTES_OF_TASK", 100)
    try:
        parts = re.findall(r"hashpartitioning\(.*?, (\d+)\), ENSURE_REQUIREMENTS", _plan(jobs.user_status_history(spark, folder)))
        assert parts and min(map(int, parts)) > 20
    finally:
        spark.conf.unset(session.FIRST_PARTITIONS_CONF)


def test_funnel_finds_sign_ups_once(spark, folder):
    report = jobs.activation_funnel(spark, folder)
    assert _plan(report).count("EqualTo(event_type,CREATED)") == 1
    assert {r.step_name: (r.users, r.median_days) for r in report.collect()} == {
        "SIGN_UP": (1, 0), "CARD": (1, 1), "PURCHASE": (1, 3), "REWARD": (0, None)}
