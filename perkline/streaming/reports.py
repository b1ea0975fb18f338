"""Structured Streaming versions of reports whose inputs arrive continuously.

Each job reads new Parquet files of a source folder as they land, keeps its
running result in Spark's checkpointed state and stores the result table
through ``foreachBatch``.  After a stop, restarting with the same checkpoint
folder resumes from the last committed batch: file offsets and state are
restored, and each batch's write is idempotent (it goes to a folder named by
the batch), so no row is counted or written twice.

Late rows need no special handling: no watermark is set, so a row updates the
day (or month) of its own event time however late it arrives.  The state is
one row per report group (days x brands, days x response times), except for
distinct membership numbers, which are kept exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perkline.functions.time import month_start
from perkline.operators.events import restrict_to_known
from perkline.plans import activity, errors, user_status
from perkline.plans.api import CALL_COLUMNS
from perkline.plans.finance import partner_registered_users
from perkline.operators.intervals import bounded_calendar
from perkline.plans.timelines import user_brands
from perkline.sources.schemas import SCHEMAS
from perkline.sources.sinks import MissingReport, read_mart, write_mart
from perkline.sources.staging import SourceTables, known_users
from perkline.streaming.keyed_table import FOLD_EVERY, BatchLog, KeyedTable


def read_stream(spark: SparkSession, name: str, folder: str,
                max_files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of a source folder, with the source's declared schema.

    A batch takes all files that have arrived, unless ``max_files_per_batch`` limits the rate.
    """
    stream = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", max_files_per_batch)
    return stream.parquet(folder)


def _start(df: DataFrame, mode: str, sink, checkpoint: str, once: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def user_registrations_daily_stream(spark: SparkSession, stream_dir: str, table_path: str, checkpoint: str,
                                    once: bool = True) -> StreamingQuery:
    """Daily CREATED and DELETED counts per brand, kept open for late rows.

    The aggregation state holds one row per (day, brand); each batch stores
    the groups that it changes.  Read the table with ``registrations_table``.
    """
    events = read_stream(spark, "user_events", stream_dir).where(F.col("event_type").isNotNull())
    counts = activity.user_registrations_daily(events)
    return _start(counts, "update", registrations_table(spark, table_path).put, checkpoint, once)


def registrations_table(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(spark, table_path, ["date", "brand"])


def api_response_histogram_stream(spark: SparkSession, stream_dir: str, calendar: DataFrame, table_path: str,
                                  checkpoint: str, api_channel: str, as_of: dt.date,
                                  once: bool = True) -> StreamingQuery:
    """Partner API calls per day and response time, updated as calls arrive.

    Each call is joined to the (static, broadcast) calendar as it arrives; a
    call after ``as_of`` or outside the calendar falls under a NULL date.
    Each batch stores the groups that it changes; read them with
    ``histogram_table``.
    """
    calls = read_stream(spark, "api_calls", stream_dir).where(F.col("channel") == api_channel)
    days = bounded_calendar(calendar, as_of).withColumn("_allowed", F.lit(True))
    complete = F.lit(True)
    for c in CALL_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    rows = (calls.select(F.to_date("date_time").alias("date"), "response_time", complete.alias("_complete"))
                 .join(days, "date", "left")
                 .withColumn("date", F.when(F.col("_allowed"), F.col("date"))))
    hist = rows.groupBy("date", "response_time").agg(F.count_if("_complete").alias("total_call_count"))
    return _start(hist, "update", histogram_table(spark, table_path).put, checkpoint, once)


def histogram_table(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(spark, table_path, ["date", "response_time"])


def _append_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}")
    return write


def membership_numbers_stream(spark: SparkSession, stream_dir: str, table_path: str, checkpoint: str,
                              once: bool = True) -> StreamingQuery:
    """Keep each distinct (month, merchant, user, membership number) once.

    ``dropDuplicates`` keeps the seen combinations as streaming state, so a
    membership number seen again in the same month adds nothing; new ones are
    appended under their batch id, and a replayed batch rewrites only its own
    folder.  The user is kept so that qualification can follow user events
    that arrive later.
    """
    txns = read_stream(spark, "transactions", stream_dir)
    rows = txns.select(month_start("event_date_time").alias("date"), F.col("provider_slug").alias("merchant"),
                       "user_id", "loyalty_id")
    distinct = rows.dropDuplicates(["date", "merchant", "user_id", "loyalty_id"])
    return _start(distinct, "append", _append_batch(table_path), checkpoint, once)


def revenue_active_members_from_state(spark: SparkSession, table_path: str, user_events: DataFrame,
                                      channel: str) -> DataFrame:
    """Monthly distinct membership numbers per merchant for partner-registered users,
    read from the stored distinct set and the current user events."""
    seen = spark.read.parquet(table_path).drop("batch_id")
    qualified = restrict_to_known(seen, partner_registered_users(user_events, channel), ["user_id"])
    return (qualified.groupBy("date", "merchant", F.lit(channel).alias("channel"))
                     .agg(F.count_distinct("loyalty_id").alias("active_user")))


def user_status_history_stream(spark: SparkSession, events_dir: str, transactions_dir: str, table_path: str, checkpoint: str,
                               as_of: dt.date, days: int = 30, once: bool = True) -> StreamingQuery:
    """Status intervals per user, recomputed for the users of each batch only.

    The state keeps what counts for a user's status: every registration and removal, and the days of purchases and visits.
    These are sets, so late and repeated rows find their place.  A batch hands out the whole set of each user that it touches,
    and the batch report's own rules turn it into intervals.  Read them with ``current_status_history``.
    """
    rows = user_status.user_activity(read_stream(spark, "user_events", events_dir),
                                         read_stream(spark, "transactions", transactions_dir))
    turn = F.col("meaning").isin(user_status.OPENS, user_status.CLOSES)
    fact = F.struct(F.when(turn, F.col("event_date_time")).otherwise(F.to_date("event_date_time").cast("timestamp_ntz"))
                    .alias("event_date_time"), F.when(turn, F.col("event_id")).alias("event_id"), "meaning")
    facts = rows.where("user_id IS NOT NULL").groupBy("user_id").agg(F.collect_set(fact).alias("facts"))
    table = KeyedTable(spark, table_path, ["user_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        # A user is known by events of their own; purchases alone wait in the state.
        known = batch.where(F.exists("facts", lambda f: f["meaning"] != user_status.BUYS))
        events = known.select("user_id", F.explode("facts").alias("f")).select("user_id", "f.*")
        table.put(user_status.status_history(events, ["user_id"], as_of, days), batch_id)

    return _start(facts, "update", process, checkpoint, once)


def current_status_history(spark: SparkSession, table_path: str, brands: DataFrame) -> DataFrame:
    """The stored intervals with each user's brand as it is now."""
    history = user_status.with_one_brand(KeyedTable(spark, table_path, ["user_id"]).read(), brands)
    return history.select("user_id", "status_from_date", "status_to_date", "brand", "current_status", "days_in_current_status",
                          "previous_status", "days_in_previous_status", "days_since_registration")


# Streams whose earlier output rows change when later rows arrive ---------------
#
# Arrived rows are kept in a log, sorted by a hash bucket of the key that the
# report's windows run over; the stored report is partitioned by it.  A batch
# replaces the buckets of its own rows.  Every so often, and on demand after the
# last batch, those of users and cards that have changed meanwhile follow.

BUCKETS = 1024


def key_bucket(columns: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


def _write_buckets(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("bucket").parquet(path))


def _buckets(rows: DataFrame) -> set[int]:
    return {r[0] for r in rows.select("bucket").distinct().collect()}


class CorrectedReport:
    """A stored report over arrived rows that follows its tables.

    ``build`` makes the report from arrived rows and the tables as they are now.  What the report takes from users and cards
    is stored after each correction, so the next one finds whose rows have changed; where nothing has, no row is read.  Below ``path`` lie the log, that state and the report.
    """

    def __init__(self, spark: SparkSession, source: str, tables_dir: str, path: str, keys: list[str],
                 build: Callable[[DataFrame, SourceTables], DataFrame], buckets: int = BUCKETS, fold_every: int = FOLD_EVERY):
        self.spark, self.source, self.tables_dir, self.path = spark, source, tables_dir, path.rstrip("/")
        self.keys, self.build, self.buckets = keys, build, buckets
        self.log = BatchLog(spark, f"{self.path}/arrived", ["bucket"], fold_every)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch and rebuild its buckets; replaying a batch changes nothing.  Every so often, correct the others."""
        landed = batch.withColumn("bucket", key_bucket(self.keys, self.buckets))
        self.log.put(landed, batch_id)
        self._rebuild(SourceTables(self.spark, self.tables_dir), _buckets(landed))
        if (batch_id + 1) % self.log.fold_every == 0:
            self.correct()

    def correct(self) -> None:
        """Rebuild the buckets whose users or cards have changed since the last correction; all, if it is the first."""
        src = SourceTables(self.spark, self.tables_dir)
        now = {"user_id": self._users(src), "loyalty_card_id": src.loyalty_cards.select(
            "loyalty_card_id", "loyalty_plan_name", "loyalty_plan_company")}
        touched: set[int] = set()
        for key, facts in now.items():
            changed = self._changed(key, facts)
            if changed is None:
                touched = set(range(self.buckets))
            elif not changed.isEmpty():
                touched |= _buckets(self.log.read().join(changed, key, "left_semi"))
        self._rebuild(src, touched)
        for key, facts in now.items():
            write_mart(facts, self.path, "seen", key)

    def _rebuild(self, src: SourceTables, touched: set[int]) -> None:
        if touched:
            rows = self.log.read().where(F.col("bucket").isin(sorted(touched))).drop("bucket")
            _write_buckets(self.build(rows, src).withColumn("bucket", key_bucket(self.keys, self.buckets)), f"{self.path}/report")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/report").drop("bucket")

    def _users(self, src: SourceTables) -> DataFrame:
        known = known_users(src.user_events).where(F.col("user_id").isNotNull()).distinct()
        return user_brands(src.user_events, src.card_adds).join(known.withColumn("known", F.lit(True)), "user_id", "full_outer")

    def _changed(self, key: str, facts: DataFrame) -> DataFrame | None:
        """The keys whose facts are not those of the last correction; None if there was none."""
        try:
            before = read_mart(self.spark, self.path, "seen", key)
        except MissingReport:
            return None
        return facts.exceptAll(before).unionByName(before.exceptAll(facts)).select(key).distinct()


def card_error_report(spark: SparkSession, tables_dir: str, path: str, buckets: int = BUCKETS) -> CorrectedReport:
    """Card errors over the status changes that have arrived.

    A change arriving late can become the next change of a stored error, flipping its resolution flags and end time;
    rebuilding the whole bucket of its (plan, user) makes every such row right.
    """
    def build(changes: DataFrame, src: SourceTables) -> DataFrame:
        return errors.card_errors(changes, src.loyalty_cards, src.status_lookup, user_brands(src.user_events, src.card_adds))
    return CorrectedReport(spark, "status_changes", tables_dir, path, ["loyalty_plan_name", "user_id"], build, buckets)


def enriched_transaction_report(spark: SparkSession, tables_dir: str, path: str, buckets: int = BUCKETS) -> CorrectedReport:
    """Arrived transactions of known users with date, plan company and brand."""
    def build(transactions: DataFrame, src: SourceTables) -> DataFrame:
        known = restrict_to_known(transactions, src.user_events, ["user_id"])
        return activity.transactions_enriched(known, src.loyalty_cards, user_brands(src.user_events, src.card_adds))
    return CorrectedReport(spark, "transactions", tables_dir, path, ["user_id"], build, buckets)


def corrected_report_stream(report: CorrectedReport, stream_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Feed a corrected report with its source's rows as they arrive."""
    return _start(read_stream(report.spark, report.source, stream_dir), "append", report.add, checkpoint, once)
