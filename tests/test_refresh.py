"""Full refresh stores every report; a rerun gives the same tables."""

import os

from perkline.plans.refresh import MARTS, full_refresh
from perkline.sources.sinks import read_mart


def test_full_refresh_is_repeatable(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    first = {(r["area"], r["table_name"]): r["row_count"] for r in full_refresh(spark, folder, scratch).collect()}
    assert set(first) == {(m.area, m.table) for m in MARTS}
    snapshot = sorted(map(repr, read_mart(spark, scratch, "dashboards_non_anon", "user_status").collect()))
    second = {(r["area"], r["table_name"]): r["row_count"] for r in full_refresh(spark, folder, scratch).collect()}
    assert first == second
    assert sorted(map(repr, read_mart(spark, scratch, "dashboards_non_anon", "user_status").collect())) == snapshot
    assert read_mart(spark, scratch, "quarantine", "unknown_user_rows").count() > 0
    assert spark.catalog.tableExists("user_timeline") and spark.catalog.tableExists("staged_user_events")


def test_incremental_refresh_rebuilds_what_reads_a_changed_source(spark, data_dir, scratch, monkeypatch):
    from perkline.plans import refresh
    from perkline.sources.readers import read_source
    from perkline.sources.schemas import SOURCE_NAMES
    monkeypatch.setattr(refresh, "MARTS", [m for m in MARTS if m.area == "finance" or m.table in (
        "api_response_histogram", "user_status", "user_status_snapshot")])
    folder = f"{scratch}/sources"
    for name in SOURCE_NAMES:
        read_source(spark, name, os.path.join(data_dir, "sf0.001")).write.parquet(f"{folder}/{name}.parquet")
    refresh.full_refresh(spark, folder, f"{scratch}/wh").collect()
    assert not [r for r in refresh.incremental_refresh(spark, folder, f"{scratch}/wh").collect() if r.rebuilt]
    late = read_source(spark, "transactions", folder).limit(1).selectExpr("* EXCEPT (loyalty_id)", "'late' AS loyalty_id")
    late.write.mode("append").parquet(f"{folder}/transactions.parquet")
    rebuilt = {r.table_name for r in refresh.incremental_refresh(spark, folder, f"{scratch}/wh").collect() if r.rebuilt}
    assert rebuilt == {"revenue_active_members", "user_status", "user_status_snapshot"}
    refresh.full_refresh(spark, folder, f"{scratch}/whole").collect()
    for mart in refresh.MARTS:
        rows = [sorted(map(repr, read_mart(spark, f"{scratch}/{place}", mart.area, mart.table).collect())) for place in ("wh", "whole")]
        assert rows[0] == rows[1], mart.table
