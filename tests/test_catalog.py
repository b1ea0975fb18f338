"""Reports as catalog tables: found and published by name, exchanged in one step."""

import os
import threading

import pytest

from perkline.plans import refresh
from perkline.plans.builder import ReportBuilder
from perkline.sources.readers import SourceError, read_source_table, register_sources
from perkline.sources.sinks import publish_table, read_mart, write_mart


def test_catalog_refresh_publishes_every_report(spark, data_dir, scratch, monkeypatch):
    register_sources(spark, os.path.join(data_dir, "sf0.001"), "raw_wallet")
    marts = [m for m in refresh.MARTS if m.area in ("finance", "dashboards_non_anon") or m.table == "user_status_snapshot"]
    monkeypatch.setattr(refresh, "MARTS", marts)
    first = refresh.catalog_refresh(spark, "raw_wallet", scratch).collect()
    assert {(r.area, r.table_name): r.row_count for r in first} == {
        (m.area, m.table): spark.table(f"{m.area}.{m.table}").count() for m in marts}
    wanted = ReportBuilder.open(spark, os.path.join(data_dir, "sf0.001")).revenue_new_cards
    got = spark.table("finance.revenue_new_cards")
    assert got.columns == wanted.columns and sorted(map(repr, got.collect())) == sorted(map(repr, wanted.collect()))

    def failing(*args):
        raise RuntimeError("made to fail")
    monkeypatch.setattr("perkline.plans.finance.revenue_new_cards", failing)
    with pytest.raises(RuntimeError, match="made to fail"):
        refresh.catalog_refresh(spark, "raw_wallet", scratch)
    assert sorted(map(repr, spark.table("finance.revenue_new_cards").collect())) == sorted(map(repr, wanted.collect()))


def test_readers_see_one_version_at_a_time(spark, scratch):
    """Each version has one value in all its rows, in a column named after the version."""
    def publish(version):
        rows = spark.range(1000, numPartitions=4).selectExpr("id", f"{version} AS version", f"{version} AS v{version % 2}")
        publish_table(spark, "shop", "report", write_mart(rows, scratch, "shop", "report"))

    publish(0)
    seen, failed, done, finished = set(), [], threading.Event(), threading.Semaphore(0)

    def read():
        while not done.is_set():
            try:
                rows = spark.table("shop.report").collect()
                seen.add((len(rows), len({r.version for r in rows}), f"v{rows[0].version % 2}" in rows[0].asDict()))
            except Exception as error:
                failed.append(error)
            finished.release()

    reader = threading.Thread(target=read)
    reader.start()
    for version in range(1, 9):
        publish(version)
        finished.acquire()
    done.set()
    reader.join()
    assert not failed and seen == {(1000, 1, True)}
    assert read_mart(spark, scratch, "shop", "report").first().version == 8


def test_missing_source_tables_fail(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS partly")
    spark.sql("CREATE OR REPLACE VIEW partly.calendar AS SELECT 1 AS year")
    for name in ("calendar", "vouchers", "unheard_of"):
        with pytest.raises(SourceError):
            read_source_table(spark, name, "partly")
