"""Stored stream results follow tables that change after the last row arrived, in the buckets concerned only."""

from pyspark.sql import functions as F

from perkline.plans import jobs
from perkline.session import folder_names
from perkline.sources.readers import read_source
from perkline.streaming.keyed_table import BatchLog
from perkline.streaming.reports import enriched_transaction_report, key_bucket

TABLES = ("user_events", "card_adds", "loyalty_cards")


def test_transactions_follow_users_and_cards_that_arrive_later(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    transactions = read_source(spark, "transactions", folder).where("user_id IS NOT NULL")
    late = transactions.join(read_source(spark, "user_events", folder).where("event_type IS NOT NULL"), "user_id", "left_semi").first()
    for name in TABLES:
        rows = read_source(spark, name, folder)
        key = "loyalty_card_id" if name == "loyalty_cards" else "user_id"
        rows.where(F.col(key) != late[key]).write.parquet(f"{scratch}/tables/{name}.parquet")
    report = enriched_transaction_report(spark, f"{scratch}/tables", f"{scratch}/report", buckets=64)
    report.add(transactions.where("event_id % 2 = 0"), 0)
    for _ in range(2):
        report.add(transactions.where("event_id % 2 = 1"), 1)
    report.correct()
    wanted = jobs.transactions_enriched(spark, folder)
    assert 0 < report.read().count() < wanted.count()

    for name in TABLES:
        rows = read_source(spark, name, folder)
        key = "loyalty_card_id" if name == "loyalty_cards" else "user_id"
        rows.where(F.col(key) == late[key]).write.mode("append").parquet(f"{scratch}/tables/{name}.parquet")
    stored = {b: folder_names(spark, f"{scratch}/report/report/{b}") for b in folder_names(spark, f"{scratch}/report/report")}
    report.correct()
    got = report.read().select(*wanted.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, wanted.collect()))
    concerned = transactions.where((F.col("user_id") == late.user_id) | (F.col("loyalty_card_id") == late.loyalty_card_id))
    concerned = {f"bucket={r[0]}" for r in concerned.select(key_bucket(["user_id"], 64)).distinct().collect()}
    rewritten = {b for b, files in stored.items()
                 if b.startswith("bucket=") and files != folder_names(spark, f"{scratch}/report/report/{b}")}
    assert rewritten <= concerned


def test_a_log_of_many_batches_stays_small(spark, scratch):
    log = BatchLog(spark, scratch, ["k"], fold_every=4)
    for batch in range(14):
        log.put(spark.range(3, numPartitions=1).selectExpr("id % 2 AS k", f"{batch} AS v"), batch)
        if batch % 5 == 0:
            log.put(spark.range(3, numPartitions=1).selectExpr("id % 2 AS k", f"{batch} AS v"), batch)
    assert log.read().groupBy("v").count().where("count = 3").count() == 14 and log.read().count() == 42
    assert len(folder_names(spark, f"{scratch}/batches")) <= 8
    assert len(log.read().inputFiles()) <= 8
