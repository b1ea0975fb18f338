"""Status histories against a day-by-day account of each user, and the laws that the daily counts keep."""

import collections
import datetime as dt
import os

import pytest

from perkline.plans.builder import ReportBuilder
from perkline.settings import ReportSettings

AS_OF = dt.date(2024, 12, 15)
DAYS = 30


@pytest.fixture(scope="module")
def reports(spark, data_dir):
    return ReportBuilder.open(spark, os.path.join(data_dir, "sf0.001"), ReportSettings(as_of=AS_OF))


def status_by_day(events, until):
    """The status of each day from a user's first event on: {date: (status, starts a new interval)}."""
    out, day = {}, min(events)[0].date()
    while day <= until:
        past = [e for e in events if e[0].date() <= day]
        turn = max((e for e in past if e[2] in ("CREATED", "DELETED")), default=None)
        since = turn[0].date() if turn else dt.date.min
        recent = {e[2] for e in past if e[0].date() >= since and (day - e[0].date()).days < DAYS}
        if turn and turn[2] == "DELETED":
            status = "REMOVED"
        elif turn and since == day:
            status = "REGISTRATION"
        else:
            status = next((s for kind, s in (("TRANSACT", "ACTIVE"), ("REFRESH", "INACTIVE"), ("CREATED", "REGISTRATION"))
                           if kind in recent), "DORMANT")
        out[day] = (status, bool(turn) and turn[2] == "CREATED" and since == day)
        day += dt.timedelta(days=1)
    return out


def intervals(events, until):
    """Rows of the history without the brand, from the daily account."""
    runs = []
    for day, (status, starts) in status_by_day(events, until).items():
        if starts or not runs or runs[-1][1] != status:
            runs.append((day, status))
    rows = []
    for k, (day, status) in enumerate(runs):
        end = runs[k + 1][0] if k + 1 < len(runs) else None
        before = runs[k - 1] if k and status != "REGISTRATION" else None
        signed_up = max((e[0].date() for e in events if e[2] == "CREATED" and e[0].date() <= day), default=None)
        rows.append((day, end, status, ((end or until) - day).days, before and before[1], before and (day - before[0]).days,
                     signed_up and (day - signed_up).days))
    return rows


def test_user_history_equals_daily_account(reports):
    events = collections.defaultdict(list)
    for r in reports.src.user_events.collect():
        events[r.user_id].append((r.event_date_time, r.event_id, r.event_type))
    for r in reports.src.transactions.collect():
        events[r.user_id].append((r.event_date_time, r.event_id, "TRANSACT"))
    history = collections.defaultdict(list)
    for r in reports.user_status_history.drop("brand").collect():
        history[r.user_id].append(tuple(r)[1:])
    for user, own in events.items():
        assert sorted(history.pop(user, [])) == (intervals(own, AS_OF) if min(own)[0].date() <= AS_OF else [])
    assert not history


def test_states_add_up_to_the_registered(reports):
    for report in (reports.user_status_snapshot, reports.plan_status_snapshot):
        rows = report.collect()
        assert rows
        assert all(r.active_state + r.inactive_state + r.dormant_state == r.registered_users for r in rows)


def test_every_plan_registration_day_is_counted(reports):
    from pyspark.sql import functions as F
    cards = reports.src.loyalty_cards.where("loyalty_plan_name IS NOT NULL")
    days = (reports.src.card_adds.where("event_type = 'SUCCESS'").join(cards.select(
        "loyalty_card_id", F.col("loyalty_plan_name").alias("plan"), "loyalty_plan_company"), "loyalty_card_id")
        .select("user_id", "plan", "loyalty_plan_company", F.to_date("event_date_time").alias("d"))
        .where(F.col("d") <= F.lit(AS_OF)).distinct().count())
    assert reports.plan_registrations_daily.agg(F.sum("daily_registrations")).first()[0] == days


def test_partner_journeys_have_one_row_per_day_and_plan(spark, data_dir):
    b = ReportBuilder.open(spark, os.path.join(data_dir, "sf0.01"), ReportSettings(as_of=AS_OF))
    keys = ["date", "brand", "loyalty_plan_name", "loyalty_plan_company"]
    assert b.partner_card_journeys.groupBy(*keys).count().where("count > 1").isEmpty()
