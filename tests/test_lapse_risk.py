"""Risks to stop buying, held against what buyers really did afterwards."""

import datetime as dt
import os

import pytest
from tests.sources import D, T, txn, ue, write_sources

from perkline.plans.lapse import buyers_by_period, lapse_risk
from perkline.settings import DEPLOYMENT
from perkline.sources.readers import read_source


def test_periods_and_outcomes(spark, scratch):
    """Made-up purchases; periods of 10 days end on 30 June."""
    bought = [txn(1, 1, T(2024, 6, 30, 23)), txn(1, 1, T(2024, 6, 21)), txn(1, 1, T(2024, 6, 20)), txn(2, 2, T(2024, 6, 12)),
              txn(2, 2, T(2024, 6, 12, 9)), txn(2, 2, T(2024, 7, 1)), txn(3, 3, T(2024, 6, 30)), txn(4, 4, T(2024, 6, 30))]
    events = [ue(1, T(2024, 1, 1), "CREATED"), ue(2, T(2024, 1, 1), "CREATED"), ue(3, T(2024, 7, 1), "CREATED"), ue(4, T(2024, 1, 1), None)]
    folder = write_sources(spark, scratch, transactions=bought + bought[:2], user_events=events)
    rows = buyers_by_period(read_source(spark, "transactions", folder), read_source(spark, "user_events", folder), D(2024, 6, 30), 10)
    assert sorted(map(tuple, rows.collect())) == [
        (1, 0, D(2024, 6, 30), 0, 2, None), (1, 1, D(2024, 6, 20), 0, 1, False), (2, 1, D(2024, 6, 12), 8, 1, True)]


def test_no_history(spark, scratch):
    """A table whose buyers are all new gives every one the same even risk, and no quality."""
    folder = write_sources(spark, scratch, transactions=[txn(1, 1, T(2024, 6, 30))], user_events=[ue(1, T(2024, 1, 1), "CREATED")])
    risks, reached = lapse_risk(read_source(spark, "transactions", folder), read_source(spark, "user_events", folder), D(2024, 6, 30), 10)
    assert [tuple(r) for r in risks.collect()] == [(1, D(2024, 6, 30), 0.5)] and reached.count() == 0


def test_risks_against_what_followed(spark, data_dir):
    folder, as_of = os.path.join(data_dir, "sf0.1"), DEPLOYMENT.lapse_as_of
    bought, events = read_source(spark, "transactions", folder), read_source(spark, "user_events", folder)
    risks, reached = lapse_risk(bought, events, as_of, DEPLOYMENT.lapse_days)
    risk = {r.user_id: r.risk for r in risks.collect()}
    later = bought.where(f"to_date(event_date_time) > '{as_of}' AND to_date(event_date_time) <= '{as_of + dt.timedelta(days=90)}'")
    went_on = {r.user_id for r in later.select("user_id").distinct().collect()}
    gone, stayed = [r for u, r in risk.items() if u not in went_on], [r for u, r in risk.items() if u in went_on]
    ordered = sum((g > s) + (g == s) / 2 for g in gone for s in stayed) / (len(gone) * len(stayed))
    assert len(risk) >= 500 and ordered >= 0.75
    assert sum(risk.values()) / len(risk) == pytest.approx(len(gone) / len(risk), abs=0.1)
    held_out = reached.first()
    assert held_out.pairs_in_order >= 0.75 and abs(held_out.mean_risk - held_out.share_stopped) <= 0.1
    print(ordered, sum(risk.values()) / len(risk), len(gone) / len(risk), held_out)
