"""A table that batches update per key, against a dictionary."""

import random

from perkline.session import folder_names
from perkline.streaming.keyed_table import KeyedTable


def test_rows_of_a_key_come_from_its_last_batch(spark, scratch):
    """Batches are repeated, as after a stop, and the table is opened anew half-way."""
    draw = random.Random(2)
    table, want = KeyedTable(spark, scratch, ["k"], fold_every=3), {}
    for batch in range(10):
        if batch == 5:
            table = KeyedTable(spark, scratch, ["k"], fold_every=3)
        rows = {k: [(k, batch, i) for i in range(draw.randrange(1, 4))] for k in draw.sample([None, "a", "b", "c", "d"], 2)}
        want.update(rows)
        for _ in range(1 + batch % 2):
            table.put(spark.createDataFrame([r for own in rows.values() for r in own], "k string, b int, i int"), batch)
        got = sorted(map(tuple, table.read().collect()), key=str)
        assert got == sorted((r for own in want.values() for r in own), key=str)
    # What this object wrote and has folded long enough ago is gone.
    assert "5" not in folder_names(spark, f"{scratch}/batches")


def test_a_batch_writes_only_its_own_users(spark, scratch):
    import datetime as dt

    from perkline.sources.schemas import SCHEMAS
    from perkline.streaming.reports import user_status_history_stream
    from tests.sources import T, txn, ue

    def land(name, *rows):
        fields = SCHEMAS[name].fieldNames()
        spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name]).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/{name}")

    def run():
        user_status_history_stream(spark, f"{scratch}/user_events", f"{scratch}/transactions", f"{scratch}/table",
                                   f"{scratch}/checkpoint", dt.date(2024, 3, 1)).awaitTermination()

    land("user_events", *[ue(i, T(2024, 1, 1), "CREATED") for i in range(5)])
    land("transactions", txn(9, 1, T(2024, 1, 5)))
    run()
    land("transactions", txn(3, 1, T(2024, 1, 10)), txn(3, 1, T(2024, 1, 2)))
    run()
    changed = spark.read.parquet(f"{scratch}/table/batches/1")
    assert {r.user_id for r in changed.collect()} == {3}
    rows = KeyedTable(spark, f"{scratch}/table", ["user_id"]).read().where("user_id = 3").orderBy("status_from_date").collect()
    assert [(r.status_from_date.isoformat(), r.current_status) for r in rows] == [
        ("2024-01-01", "REGISTRATION"), ("2024-01-02", "ACTIVE"), ("2024-02-09", "DORMANT")]
