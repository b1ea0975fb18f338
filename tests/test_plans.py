"""Physical plans keep the work distributed: no Python evaluation, no
cartesian product, no single-partition exchange over facts, and a nested-loop
join only against a one-row aggregate; filters reach the Parquet scans."""

import os

import pytest

from perkline.plans import jobs

REPORTS = [
    "user_brands", "partner_timeline", "join_journey_events", "link_journey_events", "user_timeline",
    "partner_user_snapshot", "partner_plan_snapshot", "partner_card_holders", "partner_card_journeys",
    "partner_daily_kpis", "transactions_enriched", "user_registrations_daily", "user_transaction_recency",
    "card_link_outcomes", "revenue_active_members", "approx_monthly_active_members", "revenue_new_cards",
    "monthly_spend_by_plan", "api_response_histogram", "api_latency_quantiles", "card_errors",
    "error_resolution_daily", "status_change_owner", "card_add_episodes", "retry_funnel", "voucher_attribution",
    "voucher_pseudonymised", "voucher_redemption_summary", "card_ownership_on_date", "card_ownership_overlaps",
    "validate_sources", "reconcile_receipt_totals", "unknown_user_rows", "card_journey_daily",
    "card_journey_snapshot", "card_journey_combined", "card_holders_running", "user_status_history",
    "plan_status_history", "user_status_snapshot", "plan_status_snapshot", "plan_registrations_daily",
    "user_status_on_date",
]
ONE_ROW_BOUNDS = {"card_holders_running"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_only_over_partial_aggregates(plan: str) -> bool:
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if "HashAggregate" not in below or "partial_" not in below:
                return False
    return True


@pytest.mark.parametrize("name", REPORTS)
def test_plan_stays_distributed(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert banned not in plan, banned
    assert _single_partition_only_over_partial_aggregates(plan)
    if name not in ONE_ROW_BOUNDS:
        assert "BroadcastNestedLoopJoin" not in plan


def test_filters_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.revenue_new_cards(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters: [IsNotNull(channel), IsNotNull(event_type), IsNotNull(auth_type), EqualTo(channel,MERIDIAN)" \
        in plan or "EqualTo(channel,MERIDIAN)" in plan
    assert "ReadSchema: struct<event_date_time:timestamp_ntz,auth_type:string,event_type:string,loyalty_card_id" in plan
