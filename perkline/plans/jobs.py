"""Report jobs: each takes a Spark session and a source folder and returns the
report as a DataFrame, built with the deployment's settings.

These are the entry points a scheduler or a notebook calls; the report logic
itself lives in the plan modules and takes DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkline.plans import refresh
from perkline.plans.builder import ReportBuilder
from perkline.session import report_warehouse
from perkline.sources.history import DELIVERED, load_histories
from perkline.sources.readers import register_sources
from perkline.sources.staging import SourceTables

#: The catalog schema that holds the raw tables.
SOURCE_SCHEMA = "wallet"
#: Arrival dates that share a load where a history starts with years of deliveries.
BACKLOG_DATES = 92


def _open(spark: SparkSession, source_dir: str) -> ReportBuilder:
    return ReportBuilder.open(spark, source_dir)


def user_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).user_brands


def partner_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).partner_timeline


def join_journey_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).join_journey_events


def link_journey_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).link_journey_events


def partner_user_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).partner_user_snapshot


def partner_plan_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).partner_plan_snapshot


def partner_card_holders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).partner_card_holders


def partner_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).partner_daily_kpis


def transactions_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).transactions_enriched


def user_registrations_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).user_registrations_daily


def user_transaction_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).user_transaction_recency


def card_link_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).card_link_outcomes


def revenue_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).revenue_active_members


def approx_monthly_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).approx_monthly_active_members


def revenue_new_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).revenue_new_cards


def monthly_spend_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).monthly_spend_by_plan


def api_response_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).api_response_histogram


def api_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).api_latency_quantiles


def card_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).card_errors


def error_resolution_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).error_resolution_daily


def status_change_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).status_change_owner


def card_add_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).card_add_episodes


def retry_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).retry_funnel


def voucher_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).voucher_attribution


def voucher_pseudonymised(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).voucher_pseudonymised


def voucher_redemption_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).voucher_redemption_summary


def card_ownership_on_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).card_ownership_on_date


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).validate_sources


def reconcile_receipt_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).reconcile_receipt_totals


def unknown_user_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).unknown_user_rows


def card_journey_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).card_journey_daily


def card_journey_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).card_journey_snapshot


def card_journey_combined(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).card_journey_combined


def card_holders_running(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).card_holders_running


def user_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).user_timeline


def user_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).user_status_history


def plan_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).plan_status_history


def user_status_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).user_status_snapshot


def plan_status_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).plan_status_snapshot


def plan_registrations_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).plan_registrations_daily


def user_status_on_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).user_status_on_date


def partner_card_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).partner_card_journeys


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deployed run: all 22 reports stored under the session's report warehouse."""
    return refresh.full_refresh(spark, source_dir, report_warehouse(spark))


def catalog_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name the sources in the catalog, then build all reports from those names and publish them under theirs."""
    register_sources(spark, source_dir, SOURCE_SCHEMA)
    return refresh.catalog_refresh(spark, SOURCE_SCHEMA, report_warehouse(spark))


def source_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.run_source_tests(spark, source_dir, report_warehouse(spark))


def source_monitoring(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.monitor_sources(spark, source_dir, report_warehouse(spark))


def source_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load what the sources delivered into their stored histories, and count what these hold."""
    sources = SourceTables(spark, source_dir)
    return load_histories(spark, {name: sources.raw(name) for name in DELIVERED}, report_warehouse(spark), BACKLOG_DATES)


def lapse_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.score_lapse_risk(spark, source_dir, report_warehouse(spark))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).cohort_retention


def activation_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).activation_funnel


def member_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).member_profiles


def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).linked_accounts


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).revenue_restatements


def card_ownership_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open(spark, source_dir).card_ownership_overlaps


# staged sources

def stage_user_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).user_events


def stage_card_adds(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).card_adds


def stage_card_removals(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).card_removals


def stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).transactions


def stage_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).status_changes


def stage_vouchers(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).vouchers


def stage_loyalty_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).loyalty_cards


def stage_card_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).card_ownership


def stage_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).calendar


def stage_api_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).api_calls


def stage_status_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).status_lookup


def stage_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).users
