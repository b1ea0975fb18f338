"""One object that builds every report from one source folder.

Shared inputs (staged sources, user brands, timelines) are built once and
reused by every report that reads them, so a full refresh plans each of them
a single time.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from perkline.plans import activity, api, cohorts, errors, finance, funnel, journeys, members, partner, timelines
from perkline.plans import user_status, vouchers
from perkline.sources import key_tests, monitoring, quality
from perkline.sources.schemas import SOURCE_NAMES
from perkline.sources.staging import unknown_user_rows
from perkline.settings import DEPLOYMENT, ReportSettings
from perkline.sources.staging import SourceTables


class ReportBuilder:
    def __init__(self, sources: SourceTables, settings: ReportSettings = DEPLOYMENT):
        self.src = sources
        self.settings = settings

    @classmethod
    def open(cls, spark: SparkSession, location: str, settings: ReportSettings = DEPLOYMENT) -> "ReportBuilder":
        return cls(SourceTables(spark, location), settings)

    # shared transformations
    @cached_property
    def user_brands(self) -> DataFrame:
        return timelines.user_brands(self.src.user_events, self.src.card_adds)

    @cached_property
    def partner_timeline(self) -> DataFrame:
        s = self.src
        return timelines.partner_timeline(s.user_events, s.card_adds, s.card_removals,
                                          s.loyalty_cards, self.settings.partner_channel)

    @cached_property
    def journey_events(self) -> DataFrame:
        return timelines.journey_events(self.src.card_adds, self.src.card_removals)

    @cached_property
    def join_journey_events(self) -> DataFrame:
        return timelines.events_of_journey(self.journey_events, "JOIN")

    @cached_property
    def link_journey_events(self) -> DataFrame:
        return timelines.events_of_journey(self.journey_events, "LINK")

    # partner reports
    @cached_property
    def partner_user_snapshot(self) -> DataFrame:
        return partner.partner_user_snapshot(self.partner_timeline, self.src.calendar, self.settings)

    @cached_property
    def partner_plan_snapshot(self) -> DataFrame:
        return partner.partner_plan_snapshot(self.partner_timeline, self.src.calendar, self.settings)

    @cached_property
    def partner_card_holders(self) -> DataFrame:
        return partner.partner_card_holders(self.partner_timeline, self.src.calendar, self.settings)

    @cached_property
    def partner_card_journeys(self) -> DataFrame:
        s = self.src
        return partner.partner_card_journeys(s.card_adds, s.card_removals, s.loyalty_cards, s.calendar, self.settings)

    @cached_property
    def partner_daily_kpis(self) -> DataFrame:
        return partner.partner_daily_kpis(self.partner_user_snapshot, self.partner_card_holders)

    # activity
    @cached_property
    def transactions_enriched(self) -> DataFrame:
        return activity.transactions_enriched(self.src.transactions, self.src.loyalty_cards, self.user_brands)

    @cached_property
    def user_registrations_daily(self) -> DataFrame:
        return activity.user_registrations_daily(self.src.user_events)

    @cached_property
    def user_transaction_recency(self) -> DataFrame:
        return activity.user_transaction_recency(self.src.user_events, self.src.transactions, self.settings.as_of)

    @cached_property
    def card_link_outcomes(self) -> DataFrame:
        return activity.card_link_outcomes(self.src.card_adds, self.src.card_removals)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return cohorts.cohort_retention(self.src.user_events, self.src.transactions, self.settings.as_of)

    @cached_property
    def activation_funnel(self) -> DataFrame:
        s = self.src
        return cohorts.activation_funnel(s.user_events, s.card_adds, s.transactions, s.vouchers, self.settings.as_of)

    # whole accounts; these read the raw tables, so that accounts without events count too
    @cached_property
    def member_profiles(self) -> DataFrame:
        raw, midnight = self.src.raw, dt.datetime.combine(self.settings.as_of, dt.time())
        return members.member_profiles(raw("users"), raw("user_events"), raw("card_adds"), raw("card_removals"), raw("transactions"),
                                       raw("card_ownership"), raw("vouchers"), midnight, self.settings.profile_currency)

    @cached_property
    def linked_accounts(self) -> DataFrame:
        raw = self.src.raw
        return members.linked_accounts(raw("users"), raw("user_events"), raw("card_adds"), raw("transactions"), raw("card_ownership"))

    # finance
    @cached_property
    def revenue_restatements(self) -> DataFrame:
        raw = self.src.raw
        return finance.revenue_restatements(raw("transactions"), raw("card_adds"), raw("user_events"), self.settings.partner_channel)

    @cached_property
    def revenue_active_members(self) -> DataFrame:
        return finance.revenue_active_members(self.src.transactions, self.src.user_events,
                                              self.settings.partner_channel)

    @cached_property
    def approx_monthly_active_members(self) -> DataFrame:
        return finance.approx_monthly_active_members(self.src.transactions, self.src.user_events,
                                                     self.settings.partner_channel)

    @cached_property
    def revenue_new_cards(self) -> DataFrame:
        return finance.revenue_new_cards(self.src.card_adds, self.settings.partner_channel)

    @cached_property
    def monthly_spend_by_plan(self) -> DataFrame:
        return finance.monthly_spend_by_plan(self.src.transactions)

    # api
    @cached_property
    def api_response_histogram(self) -> DataFrame:
        return api.api_response_histogram(self.src.api_calls, self.src.calendar,
                                          self.settings.partner_api_channel, self.settings.as_of)

    @cached_property
    def api_latency_quantiles(self) -> DataFrame:
        return api.api_latency_quantiles(self.src.api_calls)

    # card status errors
    @cached_property
    def card_errors(self) -> DataFrame:
        return errors.card_errors(self.src.status_changes, self.src.loyalty_cards, self.src.status_lookup,
                                  self.user_brands)

    @cached_property
    def error_resolution_daily(self) -> DataFrame:
        return errors.error_resolution_daily(self.card_errors)

    @cached_property
    def status_change_owner(self) -> DataFrame:
        return errors.status_change_owner(self.src.status_changes, self.src.card_ownership)

    # card-add funnel
    @cached_property
    def card_add_episodes(self) -> DataFrame:
        return funnel.card_add_episodes(self.src.card_adds)

    @cached_property
    def retry_funnel(self) -> DataFrame:
        return funnel.retry_funnel(self.src.card_adds, self.settings.partner_channel, self.settings.excluded_plans)

    # vouchers
    @cached_property
    def voucher_attribution(self) -> DataFrame:
        return vouchers.voucher_attribution(self.src.vouchers, self.src.card_ownership, self.src.loyalty_cards)

    @cached_property
    def voucher_pseudonymised(self) -> DataFrame:
        return vouchers.voucher_pseudonymised(self.voucher_attribution, self.user_brands,
                                              self.settings.brand_channel)

    @cached_property
    def voucher_redemption_summary(self) -> DataFrame:
        return vouchers.voucher_redemption_summary(self.src.vouchers, self.src.loyalty_cards)

    @cached_property
    def card_ownership_on_date(self) -> DataFrame:
        return vouchers.card_ownership_on_date(self.src.card_ownership, self.settings.ownership_instant)

    # data checks
    @cached_property
    def validate_sources(self) -> DataFrame:
        return quality.validate_sources({n: self.src.raw(n) for n in SOURCE_NAMES})

    @cached_property
    def source_tests(self) -> DataFrame:
        return key_tests.source_tests(self.src.spark, {n: self.src.raw(n) for n in (*key_tests.TESTED, "receipt_lines")})

    @cached_property
    def source_monitoring(self) -> DataFrame:
        return monitoring.source_monitoring(self.src.spark, {n: self.src.raw(n) for n in monitoring.ARRIVALS},
                                            self.settings.monitored_from, self.settings.as_of)

    @cached_property
    def reconcile_receipt_totals(self) -> DataFrame:
        return quality.reconcile_receipt_totals(self.src.raw("transactions").select("transaction_id", "spend_amount"),
                                                self.src.receipt_lines)

    @cached_property
    def unknown_user_rows(self) -> DataFrame:
        ue = self.src.user_events
        return (unknown_user_rows(self.src.raw("card_adds"), ue, "card_adds")
                .unionByName(unknown_user_rows(self.src.raw("card_removals"), ue, "card_removals"))
                .unionByName(unknown_user_rows(self.src.raw("transactions"), ue, "transactions")))

    # card journeys
    @cached_property
    def card_journey_daily(self) -> DataFrame:
        return journeys.card_journey_daily(self.src.card_adds, self.src.card_removals, self.src.loyalty_cards,
                                           self.user_brands)

    @cached_property
    def card_journey_snapshot(self) -> DataFrame:
        return journeys.card_journey_snapshot(self.journey_events, self.src.loyalty_cards, self.user_brands,
                                              self.src.calendar, self.settings.as_of)

    @cached_property
    def card_journey_combined(self) -> DataFrame:
        return journeys.card_journey_combined(self.card_journey_daily, self.card_journey_snapshot)

    @cached_property
    def card_holders_running(self) -> DataFrame:
        return journeys.card_holders_running(self.src.user_events, self.src.card_adds, self.src.card_removals,
                                             self.user_brands, self.src.calendar)

    # activity statuses
    @cached_property
    def user_timeline(self) -> DataFrame:
        s = self.src
        return timelines.user_timeline(s.user_events, s.card_adds, s.card_removals, s.transactions,
                                       s.loyalty_cards, self.user_brands)

    @cached_property
    def user_status_history(self) -> DataFrame:
        s = self.src
        return user_status.user_status_history(s.user_events, s.transactions, self.user_brands, self.settings.as_of,
                                               self.settings.inactivity_days)

    @cached_property
    def plan_status_history(self) -> DataFrame:
        s = self.src
        return user_status.plan_status_history(s.user_events, s.card_adds, s.card_removals, s.transactions,
                                               s.loyalty_cards, self.user_brands, self.settings.as_of,
                                               self.settings.inactivity_days)

    @cached_property
    def user_status_snapshot(self) -> DataFrame:
        return user_status.user_status_snapshot(self.user_status_history, self.src.calendar, self.settings.as_of)

    @cached_property
    def plan_status_snapshot(self) -> DataFrame:
        return user_status.plan_status_snapshot(self.plan_status_history, self.src.calendar, self.settings.as_of)

    @cached_property
    def plan_registrations_daily(self) -> DataFrame:
        return user_status.plan_registrations_daily(self.plan_status_history)

    @cached_property
    def user_status_on_date(self) -> DataFrame:
        return user_status.user_status_on_date(self.user_status_history, self.settings.as_of)

    @cached_property
    def card_ownership_overlaps(self) -> DataFrame:
        return quality.ownership_overlaps(self.src.card_ownership)
