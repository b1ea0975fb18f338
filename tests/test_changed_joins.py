"""Reports on card journeys do not depend on how Spark joins the removals, which it may change while a query runs."""

import datetime as dt

import pytest

from perkline.plans import jobs
from tests.sources import add, card, removal, ue, write_sources

T = dt.datetime


@pytest.mark.parametrize("report, removed", [("card_journey_combined", "join_deleted_state"),
                                             ("card_journey_snapshot", "join_removed_state")])
def test_report_stacks_without_shared_partitions(spark, scratch, report, removed):
    users, start = range(1, 31), T(2024, 12, 1, 9)
    folder = write_sources(
        spark, scratch, user_events=[ue(u, start, "CREATED") for u in users], loyalty_cards=[card(u) for u in users],
        card_adds=[add(u, u, start + dt.timedelta(days=1), "SUCCESS") for u in users],
        card_removals=[removal(u, u, start + dt.timedelta(days=3)) for u in range(1, 4)])
    spark.conf.unset("spark.sql.unionOutputPartitioning")
    report = getattr(jobs, report)(spark, folder)
    by_user = spark.range(9).repartition(4, "id")
    plan = by_user.union(by_user).groupBy("id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan[:plan.index("Union")]
    rows = {r.date: r for r in report.collect()}
    assert (rows[dt.date(2024, 12, 10)][removed], rows[dt.date(2024, 12, 10)].join_success_state) == (3, 27)


def test_journey_events_are_dealt_anew_after_stacking(spark, scratch):
    start = T(2024, 12, 1)
    folder = write_sources(spark, scratch, user_events=[ue(u, start, "CREATED") for u in range(3000)],
                           card_adds=[add(u, u, start, "SUCCESS") for u in range(3000)], card_removals=[removal(1, 1, start)])
    # Only the removals are small enough to be broadcast, and the session lets a union keep the partitions that its inputs share.
    eager = {"spark.sql.autoBroadcastJoinThreshold": "2000", "spark.sql.unionOutputPartitioning": "true"}
    events = jobs.join_journey_events(spark, folder)
    before = {name: spark.conf.get(name) for name in eager}
    try:
        for name, value in eager.items():
            spark.conf.set(name, value)
        plan = events._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    assert "Exchange" in plan[:plan.index("Union")]
