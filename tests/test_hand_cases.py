"""Hand-worked cases: small made-up event logs whose expected reports were
worked out by hand from the report rules."""

import decimal

import pytest

from perkline.plans.builder import ReportBuilder
from perkline.settings import ReportSettings
from tests.sources import D, T, add, card, removal, rows_of, txn, ue, write_sources

SETTINGS = ReportSettings(as_of=D(2024, 3, 1))
LATE_REFRESH = T(2024, 6, 1, 12)


def build(spark, scratch, settings=SETTINGS, **tables):
    return ReportBuilder.open(spark, write_sources(spark, scratch, **tables), settings)


def history(df):
    return rows_of(df, "status_from_date", "status_to_date", "current_status", "days_in_current_status",
                   "days_since_registration")


def test_user_status_basic(spark, scratch):
    b = build(spark, scratch, user_events=[ue(1, T(2024, 1, 1, 10), "CREATED")],
              transactions=[txn(1, 11, T(2024, 1, 10, 10))], loyalty_cards=[card(11)])
    assert history(b.user_status_history) == [
        (D(2024, 1, 1), D(2024, 1, 10), "REGISTRATION", 9, 0),
        (D(2024, 1, 10), D(2024, 2, 9), "ACTIVE", 30, 9),
        (D(2024, 2, 9), None, "DORMANT", 21, 39),
    ]


def test_purchase_on_day_30_keeps_user_active(spark, scratch):
    b = build(spark, scratch, user_events=[ue(1, LATE_REFRESH, "REFRESH")],
              transactions=[txn(1, 11, T(2024, 1, 10, 10)), txn(1, 11, T(2024, 2, 9, 10))],
              loyalty_cards=[card(11)])
    got = rows_of(b.user_status_history, "status_from_date", "status_to_date", "current_status")
    assert got == [(D(2024, 1, 10), None, "ACTIVE")]


def test_purchase_on_day_31_passes_through_dormant(spark, scratch):
    b = build(spark, scratch, user_events=[ue(1, LATE_REFRESH, "REFRESH")],
              transactions=[txn(1, 11, T(2024, 1, 10, 10)), txn(1, 11, T(2024, 2, 10, 10))],
              loyalty_cards=[card(11)])
    got = rows_of(b.user_status_history, "status_from_date", "status_to_date", "current_status")
    assert got == [(D(2024, 1, 10), D(2024, 2, 9), "ACTIVE"), (D(2024, 2, 9), D(2024, 2, 10), "DORMANT"),
                   (D(2024, 2, 10), None, "ACTIVE")]


def test_refresh_makes_inactive_then_dormant(spark, scratch):
    b = build(spark, scratch, user_events=[ue(1, T(2024, 1, 20, 10), "REFRESH")],
              transactions=[txn(1, 11, T(2024, 1, 10, 10))], loyalty_cards=[card(11)])
    got = rows_of(b.user_status_history, "status_from_date", "status_to_date", "current_status")
    assert got == [(D(2024, 1, 10), D(2024, 2, 9), "ACTIVE"), (D(2024, 2, 9), D(2024, 2, 19), "INACTIVE"),
                   (D(2024, 2, 19), None, "DORMANT")]
    snap = {r["date"]: r for r in b.user_status_snapshot.collect()}
    last = snap[D(2024, 3, 1)]
    assert (last["registered_users"], last["dormant_state"]) == (1, 1)


def test_deletion_silences_timer(spark, scratch):
    b = build(spark, scratch, user_events=[ue(1, T(2024, 1, 1, 10), "CREATED"), ue(1, T(2024, 1, 5, 10), "DELETED")])
    got = rows_of(b.user_status_history, "status_from_date", "status_to_date", "current_status")
    assert got == [(D(2024, 1, 1), D(2024, 1, 5), "REGISTRATION"), (D(2024, 1, 5), None, "REMOVED")]


def test_created_refresh_deleted_keeps_only_refresh(spark, scratch):
    b = build(spark, scratch, user_events=[ue(1, T(2024, 1, 1, 10), "CREATED"), ue(1, T(2024, 1, 2, 10), "REFRESH"),
                                           ue(1, T(2024, 1, 3, 10), "DELETED")])
    assert rows_of(b.user_timeline, "event") == [("REFRESH",)]


def test_refresh_copied_per_earlier_registration(spark, scratch):
    b = build(spark, scratch, user_events=[ue(1, T(2024, 1, 10, 10), "REFRESH")],
              card_adds=[add(1, 11, T(2024, 1, 1, 10), "SUCCESS"), add(1, 12, T(2024, 1, 2, 10), "SUCCESS")],
              loyalty_cards=[card(11), card(12)])
    refreshes = b.user_timeline.where("event = 'REFRESH'").collect()
    assert len(refreshes) == 2
    got = rows_of(b.user_status_history, "status_from_date", "status_to_date", "current_status")
    assert got == [(D(2024, 1, 10), D(2024, 2, 9), "INACTIVE"), (D(2024, 2, 9), None, "DORMANT")]


def test_registration_kept_beside_same_day_purchase(spark, scratch):
    b = build(spark, scratch, user_events=[ue(1, LATE_REFRESH, "REFRESH")],
              card_adds=[add(1, 11, T(2024, 1, 1, 9), "SUCCESS")],
              transactions=[txn(1, 11, T(2024, 1, 1, 10))], loyalty_cards=[card(11)])
    got = rows_of(b.plan_status_history, "status_from_date", "status_to_date", "current_status")
    assert got[:2] == [(D(2024, 1, 1), D(2024, 1, 2), "REGISTRATION"), (D(2024, 1, 2), D(2024, 1, 31), "ACTIVE")]
    assert b.plan_registrations_daily.count() == 1


def test_two_brands_repeat_spend(spark, scratch):
    b = build(spark, scratch, user_events=[ue(1, T(2024, 1, 1), "CREATED", brand="B1"),
                                           ue(1, T(2024, 1, 2), "REFRESH", brand="B2")],
              transactions=[txn(1, 11, T(2024, 1, 3), "10.00")], loyalty_cards=[card(11)])
    got = rows_of(b.transactions_enriched, "brand", "spend_amount")
    assert got == [("B1", decimal.Decimal("10.00")), ("B2", decimal.Decimal("10.00"))]


def test_partner_user_snapshot_slice(spark, scratch):
    s = SETTINGS.with_(as_of=D(2024, 1, 4))
    b = build(spark, scratch, s, user_events=[ue(1, T(2024, 1, 1, 10), "CREATED"),
                                              ue(1, T(2024, 1, 3, 10), "DELETED")])
    got = rows_of(b.partner_user_snapshot, "date", "registered_users", "deregistered_users")
    assert got == [(D(2024, 1, 1), 1, 0), (D(2024, 1, 2), 1, 0), (D(2024, 1, 3), 0, 1), (D(2024, 1, 4), 0, 1)]


def test_partner_card_holders_count_users_once(spark, scratch):
    s = SETTINGS.with_(as_of=D(2024, 1, 5))
    b = build(spark, scratch, s, user_events=[ue(1, LATE_REFRESH, "REFRESH")],
              card_adds=[add(1, 11, T(2024, 1, 1, 9), "SUCCESS"), add(1, 12, T(2024, 1, 1, 10), "SUCCESS")],
              card_removals=[removal(1, 12, T(2024, 1, 3, 10))],
              loyalty_cards=[card(11, "Plan A"), card(12, "Plan B")])
    got = rows_of(b.partner_card_holders, "date", "total_lc_users_count")
    assert [c for _, c in got] == [1] * 5


def test_null_brand_splits_stock_and_flow(spark, scratch):
    s = SETTINGS.with_(as_of=D(2024, 1, 1))
    b = build(spark, scratch, s, user_events=[ue(1, LATE_REFRESH, "REFRESH", brand=None)],
              card_adds=[add(1, 11, T(2024, 1, 1, 9), "SUCCESS", brand=None)], loyalty_cards=[card(11)])
    got = rows_of(b.partner_plan_snapshot, "daily_registrations", "registered_users")
    assert got == [(0, 1), (1, 0)]


def test_removal_after_request_and_success_counts_twice(spark, scratch):
    b = build(spark, scratch, user_events=[ue(1, LATE_REFRESH, "REFRESH")],
              card_adds=[add(1, 11, T(2024, 1, 1, 9), "REQUEST"), add(1, 11, T(2024, 1, 1, 10), "SUCCESS")],
              card_removals=[removal(1, 11, T(2024, 1, 5, 10))], loyalty_cards=[card(11)])
    daily = {r["date"]: r for r in b.card_journey_daily.collect()}
    assert daily[D(2024, 1, 5)]["join_delete"] == 2
    snap = b.card_journey_snapshot.collect()
    assert min(r["date"] for r in snap) == D(2024, 1, 5)


def test_repeated_success_drops_card_from_stock_history(spark, scratch):
    b = build(spark, scratch, user_events=[ue(1, LATE_REFRESH, "REFRESH")],
              card_adds=[add(1, 11, T(2024, 1, 1, 9), "SUCCESS"), add(1, 11, T(2024, 1, 10, 9), "SUCCESS")],
              loyalty_cards=[card(11)])
    got = rows_of(b.card_journey_snapshot, "date", "join_success_state")
    assert got == [(D(2024, 1, d), 1) for d in range(1, 9)]


def test_card_holders_running_cut_at_last_end(spark, scratch):
    b = build(spark, scratch, user_events=[ue(1, T(2024, 1, 1, 8), "CREATED"), ue(2, T(2024, 1, 1, 8), "CREATED")],
              card_adds=[add(1, 11, T(2024, 1, 1, 9), "SUCCESS"), add(2, 12, T(2024, 1, 5, 9), "SUCCESS")],
              card_removals=[removal(1, 11, T(2024, 1, 3, 9))], loyalty_cards=[card(11), card(12)])
    got = rows_of(b.card_holders_running, "date", "brand", "lc_users_created", "lc_users_deleted",
                  "total_lc_users_count")
    assert got == [(D(2024, 1, 1), "B1", 1, 0, 1), (D(2024, 1, 2), None, 0, 0, 0), (D(2024, 1, 3), "B1", 0, 1, 0)]


def test_retry_funnel_rates(spark, scratch):
    users = [ue(u, LATE_REFRESH, "REFRESH") for u in (1, 2, 3)]
    adds = [add(1, 11, T(2024, 1, 1, 9), "FAILED"), add(1, 11, T(2024, 1, 1, 10), "FAILED"),
            add(1, 11, T(2024, 1, 1, 11), "SUCCESS"), add(2, 12, T(2024, 1, 1, 9), "FAILED"),
            add(3, 13, T(2024, 1, 1, 9), "SUCCESS")]
    b = build(spark, scratch, user_events=users, card_adds=adds)
    got = {r["attempt"]: r for r in b.retry_funnel.collect()}
    assert sorted(got) == [1, 3]
    one, three = got[1], got[3]
    assert (one["successes"], one["end_state"], one["total"], one["failures"]) == (1, 1, 3, 2)
    assert one["success_rate"] == pytest.approx(0.333333) and one["drop_off_rate"] == pytest.approx(0.333333)
    assert (three["successes"], three["total"], three["success_rate"], three["drop_off_rate"]) == (1, 1, 1.0, 0.0)


def test_tied_successes_make_an_empty_episode(spark, scratch):
    b = build(spark, scratch, user_events=[ue(1, LATE_REFRESH, "REFRESH")],
              card_adds=[add(1, 11, T(2024, 1, 1, 9), "SUCCESS"), add(1, 11, T(2024, 1, 1, 9), "SUCCESS")])
    (row,) = b.retry_funnel.collect()
    assert (row["attempt"], row["total"], row["success_rate"], row["drop_off_rate"]) == (2, 0, None, None)


def test_error_durations_cross_midnight(spark, scratch):
    changes = [
        {"event_id": 1, "event_date_time": T(2024, 1, 1, 23, 59, 59, 999500), "loyalty_card_id": 11,
         "loyalty_plan_name": "Plan A", "to_status_id": 4, "to_status": "Bad login", "user_id": 1},
        {"event_id": 2, "event_date_time": T(2024, 1, 2, 0, 0, 0, 100), "loyalty_card_id": 11,
         "loyalty_plan_name": "Plan A", "to_status_id": 3, "to_status": "Joined", "user_id": 1},
    ]
    b = build(spark, scratch, user_events=[ue(1, LATE_REFRESH, "REFRESH")], status_changes=changes,
              loyalty_cards=[card(11)])
    (row,) = b.card_errors.collect()
    assert [row[f"timediff_{u}"] for u in ("days", "hours", "mins", "seconds", "milliseconds")] == [1] * 5
    assert row["to_resolved"] and row["is_resolved"] and not row["is_final_state"]


def test_histogram_counts_only_complete_calls(spark, scratch):
    calls = [{"api_id": 1, "date_time": T(2024, 1, 1, 9), "method": "GET", "path": "/a", "channel": "MRD",
              "response_time": 12.0},
             {"api_id": 2, "date_time": T(2024, 1, 1, 10), "method": "GET", "path": None, "channel": "MRD",
              "response_time": 12.0}]
    b = build(spark, scratch, api_calls=calls)
    assert rows_of(b.api_response_histogram, "date", "response_time", "total_call_count") == [
        (D(2024, 1, 1), 12.0, 1)]


def test_voucher_follows_card_owner(spark, scratch):
    own = [{"loyalty_card_id": 11, "user_id": 1, "channel": "app", "valid_from": T(2024, 1, 1),
            "valid_to": T(2024, 1, 31, 23, 59, 59, 999999)},
           {"loyalty_card_id": 11, "user_id": 2, "channel": "app", "valid_from": T(2024, 2, 1),
            "valid_to": T(9999, 12, 31, 23, 59, 59, 999999)}]
    v = [{"created": T(2024, 1, 15), "loyalty_card_id": 11, "state": "REDEEMED", "voucher_code": "V1",
          "date_issued": T(2024, 1, 15), "date_redeemed": T(2024, 2, 15), "time_to_redemption": 31}]
    b = build(spark, scratch, vouchers=v, card_ownership=own, loyalty_cards=[card(11)])
    got = rows_of(b.voucher_attribution, "user_id", "voucher_code", "date_issued", "date_redeemed",
                  "time_to_redemption")
    assert got == [(1, "V1", T(2024, 1, 15), None, None), (2, None, None, T(2024, 2, 15), None)]


def test_reconcile_receipt_totals(spark, scratch):
    tx = [txn(1, 11, T(2024, 1, 1), "10.00", txn_id="s1"), txn(1, 11, T(2024, 1, 1), "10.00", txn_id="s2"),
          txn(1, 11, T(2024, 1, 1), "10.00", txn_id="s3")]
    lines = [{"transaction_id": "s1", "line_number": 1, "quantity": 2, "unit_price": decimal.Decimal("5.00")},
             {"transaction_id": "s2", "line_number": 1, "quantity": 1, "unit_price": decimal.Decimal("9.00")},
             {"transaction_id": "s4", "line_number": 1, "quantity": 1, "unit_price": decimal.Decimal("3.00")}]
    b = build(spark, scratch, transactions=tx, receipt_lines=lines)
    assert rows_of(b.reconcile_receipt_totals, "transaction_id") == [("s2",), ("s3",), ("s4",)]
