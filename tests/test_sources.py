"""Reading, staging and storing: declared schemas, failures on missing inputs,
staging laws and whole-table replacement."""

import os

import pytest
from pyspark.sql import functions as F

from perkline.sources.readers import SourceError, read_source
from perkline.sources.schemas import SCHEMAS
from perkline.sources.sinks import DEFAULT_AREA, MissingReport, area_name, mart_path, read_mart, write_mart
from perkline.sources.staging import SourceTables
from tests.sources import T, add, txn, ue, write_sources


def test_missing_source_fails(spark, scratch):
    with pytest.raises(SourceError):
        read_source(spark, "user_events", scratch)


def test_missing_used_column_fails(spark, scratch):
    df = spark.createDataFrame([(1, "x")], "event_id long, brand string")
    df.write.parquet(os.path.join(scratch, "user_events.parquet"))
    with pytest.raises(SourceError):
        read_source(spark, "user_events", scratch)


def test_declared_schema_and_carried_columns(spark, scratch):
    used = ["event_id", "event_date_time", "user_id", "external_user_ref", "event_type", "channel", "brand"]
    full = SCHEMAS["user_events"]
    sub = spark.createDataFrame([], full).select(*used)
    sub.write.parquet(os.path.join(scratch, "user_events.parquet"))
    df = read_source(spark, "user_events", scratch)
    assert df.schema == full


def test_staging_laws(spark, scratch):
    # made-up rows: a user known through a typed event, one with only an untyped event, repeats
    events = [ue(1, T(2024, 1, 1), "CREATED"), ue(1, T(2024, 1, 1), "CREATED"), ue(2, T(2024, 1, 2), None),
              ue(None, T(2024, 1, 3), "REFRESH"), ue(3, T(2024, 1, 4), "REFRESH", brand="")]
    adds = [add(1, 11, T(2024, 1, 5), "SUCCESS"), add(1, 11, T(2024, 1, 5), "SUCCESS"),
            add(2, 12, T(2024, 1, 5), "SUCCESS"), add(None, 13, T(2024, 1, 5), "SUCCESS")]
    folder = write_sources(spark, scratch, user_events=events, card_adds=adds,
                           transactions=[txn(1, 11, T(2024, 1, 6)), txn(4, 14, T(2024, 1, 6))])
    src = SourceTables(spark, folder)
    staged = src.user_events
    assert staged.where(F.col("event_type").isNull()).count() == 0
    assert staged.count() == 4 and staged.where("event_type IS NOT NULL").count() == staged.count()
    assert staged.where("brand = ''").count() == 1
    assert sorted(r["user_id"] for r in src.card_adds.collect()) == [1, 1]
    assert [r["user_id"] for r in src.transactions.collect()] == [1]
    assert src.card_adds.columns == SCHEMAS["card_adds"].fieldNames()


def test_sinks_replace_whole_tables(spark, scratch):
    assert area_name("  finance ") == "finance" and area_name(None) == DEFAULT_AREA and area_name(" ") == DEFAULT_AREA
    df = spark.range(5)
    write_mart(df, scratch, " finance ", "t")
    write_mart(spark.range(3), scratch, "finance", "t")
    assert read_mart(spark, scratch, "finance", "t").count() == 3
    assert mart_path(scratch, None, "t").endswith(f"/{DEFAULT_AREA}/t")
    with pytest.raises(MissingReport):
        read_mart(spark, scratch, "finance", "missing")


def test_check_failure_is_raised(spark):
    from perkline.sources.quality import CheckFailed, assert_passes

    assert_passes(spark.range(0), "empty")
    with pytest.raises(CheckFailed):
        assert_passes(spark.range(1), "one row")


def test_quarantine_is_stored_apart(spark, scratch):
    from perkline.plans.builder import ReportBuilder
    from perkline.plans.refresh import write_quarantine

    folder = write_sources(spark, scratch + "/src", user_events=[ue(1, T(2024, 1, 1), "CREATED")],
                           card_adds=[add(1, 11, T(2024, 1, 2), "SUCCESS"), add(9, 19, T(2024, 1, 2), "SUCCESS")])
    path = write_quarantine(ReportBuilder.open(spark, folder), scratch + "/wh")
    rows = spark.read.parquet(path).collect()
    assert [(r["source"], r["user_id"]) for r in rows] == [("card_adds", 9)]


def test_interrupted_write_keeps_the_stored_report(spark, scratch):
    write_mart(spark.range(5), scratch, "finance", "t")
    failing = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    for _ in range(2):
        with pytest.raises(Exception, match="stop"):
            write_mart(failing, scratch, "finance", "t")
        assert read_mart(spark, scratch, "finance", "t").count() == 5
    running = read_mart(spark, scratch, "finance", "t")
    write_mart(running.where("id < 2"), scratch, "finance", "t")
    assert read_mart(spark, scratch, "finance", "t").count() == 2 and running.count() == 5


def test_failed_source_tests_are_named(spark, scratch):
    from perkline.plans.refresh import run_source_tests
    from perkline.sources.key_tests import require_passes
    from perkline.sources.quality import CheckFailed
    folder = write_sources(spark, f"{scratch}/src", users=[{"user_id": 1}, {"user_id": 2}, {"user_id": 2}, {"user_id": None}],
                           user_events=[ue(1, T(2024, 1, 1), "CREATED"), ue(7, T(2024, 1, 1), "CREATED"), ue(7, T(2024, 1, 2), None)])
    results = run_source_tests(spark, folder, f"{scratch}/wh")
    assert results.count() == 23 and read_mart(spark, f"{scratch}/wh", "quality", "source_tests").count() == 23
    with pytest.raises(CheckFailed, match="^(unique users.user_id: 1; relationship user_events.user_id: 2|"
                                          "relationship user_events.user_id: 2; unique users.user_id: 1)$"):
        require_passes(results)
    require_passes(results.where("passed"))


def test_changed_columns_are_reported(spark, scratch):
    from perkline.sources.monitoring import schema_changes
    folder = write_sources(spark, scratch)
    assert schema_changes(spark, folder).count() == 0
    spark.createDataFrame([], "user_id string, extra int, channel_id long").write.parquet(f"{folder}/new/users.parquet")
    got = {(r.column_name, r.change, r.declared, r.found) for r in schema_changes(spark, f"{folder}/new").where(
        "table_name = 'users'").collect()}
    assert {("user_id", "retyped", "bigint", "string"), ("extra", "new", None, "int"), ("salt", "missing", "string", None)} < got
    assert "channel_id" not in {g[0] for g in got}
