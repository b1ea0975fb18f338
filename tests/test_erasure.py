"""Erasing users from stored tables.  All users, cards and receipts are made up for the tests."""

import glob

import pytest

from perkline.sources import erasure
from perkline.sources.schemas import SCHEMAS
from perkline.sources.sinks import VERSIONS, read_mart, write_mart
from tests.sources import T, add, card, removal, txn, ue


def _tables():
    """User 1 left; user 2 left and came back; user 3 stayed; user 4 left at the very time of the sign-up.

    Card 10 was only user 1's, card 11 went on to user 3, card 12 is user 3's, card 13 was shared by users 1 and 4.
    """
    t = T(2024, 1, 1)
    lines = [{"transaction_id": i, "line_number": 1} for i in ("own", "own", "shared", "late", "nobody", None)]
    return {
        "user_events": [ue(1, t, "CREATED"), ue(1, T(2024, 2, 1), "DELETED"), ue(1, T(2024, 3, 1), "REFRESH"), ue(1, T(2024, 3, 1), None),
                        ue(2, t, "DELETED"), ue(2, T(2024, 2, 1), "CREATED"), ue(3, t, "CREATED"), ue(4, t, "CREATED"), ue(4, t, "DELETED")],
        "card_adds": [add(1, 10, t, "SUCCESS"), add(1, 11, t, "SUCCESS"), add(3, 12, t, "SUCCESS"), add(None, 10, t, "FAILED")],
        "card_removals": [removal(1, 11, t), removal(4, 13, t)],
        "transactions": [txn(1, 10, t, txn_id="own"), txn(1, 11, t, txn_id="shared"), txn(3, 11, t, txn_id="shared"),
                         txn(None, 13, t, txn_id="late"), txn(None, None, t), txn(2, None, t)],
        "receipt_lines": lines,
        "status_changes": [{"event_id": 1, "loyalty_card_id": 10}, {"event_id": 2, "loyalty_card_id": 11}, {"event_id": 2, "loyalty_card_id": 11}],
        "vouchers": [{"loyalty_card_id": c, "state": "ISSUED"} for c in (10, 10, 11, 12, 13)],
        "loyalty_cards": [card(c) for c in (10, 11, 12, 13)],
        "card_ownership": [{"loyalty_card_id": 11, "user_id": 3}, {"loyalty_card_id": 13, "user_id": 1}],
        "users": [{"user_id": u} for u in (1, 2, 3, 4, 5)],
    }


LEFT = {"user_events": (9, 6, 3), "card_adds": (4, 3, 1), "card_removals": (2, 2, 0), "transactions": (6, 3, 3), "receipt_lines": (6, 3, 3),
        "status_changes": (3, 1, 2), "vouchers": (5, 3, 2), "loyalty_cards": (4, 2, 2), "card_ownership": (2, 1, 1), "users": (5, 2, 3)}


def _store(spark, warehouse):
    for name, rows in _tables().items():
        full = [tuple(row.get(f) for f in SCHEMAS[name].fieldNames()) for row in rows]
        write_mart(spark.createDataFrame(full, SCHEMAS[name]).coalesce(1), warehouse, "raw", name)


def _counts(result):
    return {r.table_name: (r.rows_before, r.rows_erased, r.rows_left) for r in result.collect()}


def test_erases_rows_cards_and_receipts(spark, scratch):
    _store(spark, scratch)
    _store(spark, scratch)
    assert _counts(erasure.erase_users(spark, scratch, "raw")) == LEFT
    assert [r.user_id for r in read_mart(spark, scratch, "raw", "users").orderBy("user_id").collect()] == [2, 3, 5]
    assert sorted(str(r[0]) for r in read_mart(spark, scratch, "raw", "receipt_lines").select("transaction_id").collect()) == [
        "None", "nobody", "shared"]
    for name, (_, _, left) in LEFT.items():
        files = [f for turn in range(VERSIONS) for f in glob.glob(f"{scratch}/raw/{name}/{turn}/*.parquet")]
        assert spark.read.schema(SCHEMAS[name]).parquet(*files).count() == left
    for column in ("user_id", "loyalty_card_id", "transaction_id"):
        assert spark.read.parquet(*glob.glob(f"{scratch}/erasure/{column}/*/*.parquet")).count() == 0
    assert _counts(erasure.erase_users(spark, scratch, "raw")) == {name: (left, 0, left) for name, (_, _, left) in LEFT.items()}


def test_a_rerun_finishes_what_was_stopped(spark, scratch, monkeypatch):
    _store(spark, scratch)
    erase = erasure.Erasure.erase

    def stopping(self, name):
        if name == "receipt_lines":
            raise RuntimeError("made to stop")
        return erase(self, name)
    monkeypatch.setattr(erasure.Erasure, "erase", stopping)
    with pytest.raises(RuntimeError, match="made to stop"):
        erasure.erase_users(spark, scratch, "raw")
    monkeypatch.setattr(erasure.Erasure, "erase", erase)
    left = {name: n for name, (_, _, n) in _counts(erasure.erase_users(spark, scratch, "raw")).items()}
    assert left == {name: n for name, (_, _, n) in LEFT.items()}
