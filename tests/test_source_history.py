"""Loading deliveries into a stored history."""

import datetime as dt
import glob
import random

import pytest

from perkline.sources import history as h
from perkline.sources.schemas import SCHEMAS

NAME = "card_removals"
FIELDS = SCHEMAS[NAME].fieldNames()


def _deliveries(spark, days=24):
    """Rows made up for the test: some come weeks late, twice, or without an arrival time."""
    draw, rows = random.Random(5), []
    for event in range(150):
        at = dt.datetime(2024, 1, 20) + dt.timedelta(hours=draw.randrange(24 * days))
        late = dt.timedelta(days=draw.choice([0, 0, 0, 1, 20]))
        row = {"event_id": event, "event_date_time": at, "user_id": event % 7, "loyalty_card_id": event,
               "inserted_date_time": None if event % 10 == 0 else at + late}
        rows.append(row)
        if event % 9 == 1:
            rows += [row, row | {"inserted_date_time": at + late + dt.timedelta(days=3)}]
    return rows, spark.createDataFrame([tuple(r.get(f) for f in FIELDS) for r in rows], SCHEMAS[NAME]).coalesce(1).cache()


def _first_arrivals(rows):
    first = {}
    for row in sorted(rows, key=lambda r: (r["inserted_date_time"] or r["event_date_time"])):
        first.setdefault(row["event_id"], tuple(row.get(f) for f in FIELDS))
    return sorted(first.values())


def test_each_event_is_stored_once_in_few_files(spark, scratch):
    rows, delivered = _deliveries(spark)
    history = h.SourceHistory(spark, scratch, SCHEMAS[NAME], fold_every=4)
    early = delivered.where("coalesce(inserted_date_time, event_date_time) < timestamp_ntz'2024-01-31 12:00:00'")
    h.load_arrivals(history, early)
    h.load_arrivals(history, delivered)
    stored = _first_arrivals(rows)
    assert sorted(map(tuple, history.read().collect())) == stored
    # Over 40 loads: three months and at most four loads are left to read.
    assert len(history.read().inputFiles()) <= 3 + 4 and len(glob.glob(f"{scratch}/loads/*")) == 8
    history.load(delivered, dt.date(2024, 2, 1))
    assert sorted(map(tuple, history.read().collect())) == stored
    assert history.through() == max((r["inserted_date_time"] or r["event_date_time"]).date() for r in rows)


def test_a_stopped_load_is_not_seen_and_can_be_repeated(spark, scratch, monkeypatch):
    rows, delivered = _deliveries(spark, days=8)
    history = h.SourceHistory(spark, scratch, SCHEMAS[NAME], fold_every=2)
    save, calls = h.SourceHistory._save, []

    def failing(self, *args):
        calls.append(args)
        if len(calls) % 3 == 0:
            raise RuntimeError("made to stop")
        save(self, *args)
    monkeypatch.setattr(h.SourceHistory, "_save", failing)
    seen = 0
    for _ in range(100):
        try:
            h.load_arrivals(history, delivered, dates_at_once=2)
            break
        except RuntimeError:
            ids = [r.event_id for r in history.read().collect()]
            assert len(ids) == len(set(ids)) >= seen
            seen = len(ids)
    assert len(calls) > 6 and sorted(map(tuple, history.read().collect())) == _first_arrivals(rows)


def test_an_empty_source_has_an_empty_history(spark, scratch):
    history = h.source_history(spark, scratch, NAME)
    h.load_arrivals(history, spark.createDataFrame([], SCHEMAS[NAME]))
    assert history.through() is None and h.stored_events({NAME: history.read()}).count() == 0


@pytest.mark.parametrize("name", h.DELIVERED)
def test_delivered_sources_have_arrival_times(name):
    assert {"event_id", "event_date_time", "inserted_date_time"} <= set(SCHEMAS[name].fieldNames())
