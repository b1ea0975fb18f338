"""Each report at sf0.01 equals a DuckDB statement of the same rules, written
naively (range joins against the calendar, forward window frames)."""

import decimal
import glob
import math
import os

import duckdb
import pytest

from perkline.plans import activity, api, cohorts, errors, finance, jobs, members
from perkline.sources import history, key_tests, monitoring, quality, staging

CASES = [
    (jobs.user_brands, activity.USER_BRANDS_SQL),
    (jobs.transactions_enriched, activity.TRANSACTIONS_ENRICHED_SQL),
    (jobs.user_registrations_daily, activity.USER_REGISTRATIONS_DAILY_SQL),
    (jobs.user_transaction_recency, activity.USER_TRANSACTION_RECENCY_SQL),
    (jobs.card_link_outcomes, activity.CARD_LINK_OUTCOMES_SQL),
    (jobs.revenue_active_members, finance.REVENUE_ACTIVE_MEMBERS_SQL),
    (jobs.revenue_new_cards, finance.REVENUE_NEW_CARDS_SQL),
    (jobs.monthly_spend_by_plan, finance.MONTHLY_SPEND_BY_PLAN_SQL),
    (jobs.api_response_histogram, api.API_RESPONSE_HISTOGRAM_SQL),
    (jobs.card_errors, errors.CARD_ERRORS_SQL),
    (jobs.error_resolution_daily, errors.ERROR_RESOLUTION_DAILY_SQL),
    (jobs.status_change_owner, errors.STATUS_CHANGE_OWNER_SQL),
    (jobs.card_ownership_overlaps, quality.CARD_OWNERSHIP_OVERLAPS_SQL),
    (jobs.validate_sources, quality.VALIDATE_SOURCES_SQL),
    (jobs.reconcile_receipt_totals, quality.RECONCILE_RECEIPT_TOTALS_SQL),
    (jobs.unknown_user_rows, quality.UNKNOWN_USER_ROWS_SQL),
    (jobs.stage_user_events, staging.STAGE_USER_EVENTS_SQL),
    (jobs.stage_card_adds, staging.STAGE_CARD_ADDS_SQL),
    (jobs.stage_card_removals, staging.STAGE_CARD_REMOVALS_SQL),
    (jobs.stage_transactions, staging.STAGE_TRANSACTIONS_SQL),
    (jobs.stage_status_changes, staging.STAGE_STATUS_CHANGES_SQL),
    (jobs.stage_vouchers, staging.STAGE_VOUCHERS_SQL),
    (jobs.stage_loyalty_cards, staging.STAGE_LOYALTY_CARDS_SQL),
    (jobs.stage_card_ownership, staging.STAGE_CARD_OWNERSHIP_SQL),
    (jobs.stage_calendar, staging.STAGE_CALENDAR_SQL),
    (jobs.stage_api_calls, staging.STAGE_API_CALLS_SQL),
    (jobs.stage_status_lookup, staging.STAGE_STATUS_LOOKUP_SQL),
    (jobs.stage_users, staging.STAGE_USERS_SQL),
    (jobs.source_tests, key_tests.SOURCE_TESTS_SQL),
    (jobs.source_monitoring, monitoring.SOURCE_MONITORING_SQL),
    (jobs.source_history, history.SOURCE_HISTORY_SQL),
    (jobs.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    (jobs.activation_funnel, cohorts.ACTIVATION_FUNNEL_SQL),
    (jobs.member_profiles, members.MEMBER_PROFILES_SQL),
    (jobs.revenue_restatements, finance.REVENUE_RESTATEMENTS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    return v


def _duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def duck(data_dir):
    return _duck(os.path.join(data_dir, "sf0.01"))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_matches_oracle(spark, data_dir, duck, job, sql, scale):
    df = job(spark, os.path.join(data_dir, scale))
    got = sorted(repr(tuple(_norm(v) for v in r)) for r in df.collect())
    cur = duck.execute(sql)
    cols = [d[0] for d in cur.description]
    want = sorted(repr(tuple(_norm(v) for v in r)) for r in cur.fetchall())
    assert df.columns == cols
    assert got == want


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0] in (
    jobs.card_errors, jobs.transactions_enriched, jobs.validate_sources, jobs.source_tests, jobs.source_monitoring,
    jobs.cohort_retention, jobs.activation_funnel, jobs.member_profiles, jobs.revenue_restatements)], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_oracle_on_odd_rows(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder next to the scale folders")
    df = job(spark, folder)
    got = sorted(repr(tuple(_norm(v) for v in r)) for r in df.collect())
    cur = _duck(folder).execute(sql)
    want = sorted(repr(tuple(_norm(v) for v in r)) for r in cur.fetchall())
    assert got == want
