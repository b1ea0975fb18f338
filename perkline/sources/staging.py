"""Staging: the raw sources as the reports read them.

Staging renames and casts nothing.  User events without an event type are
dropped, and card adds, card removals and transactions are kept only for users
known from the staged user events; status changes are kept for all users.
``SourceTables`` reads a source folder once and hands out staged frames.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.operators.events import drop_known, restrict_to_known
from perkline.session import SHARED_BY_UNION_CONF, keep_tasks_small, size_of_files
from perkline.sources.readers import read_source
from perkline.sources.schemas import SCHEMAS


def _columns(raw: DataFrame, name: str) -> DataFrame:
    return raw.select(*SCHEMAS[name].fieldNames())


def stage_user_events(raw: DataFrame) -> DataFrame:
    """User events that have an event type; values pass through unchanged."""
    return _columns(raw, "user_events").where(F.col("event_type").isNotNull())


def known_users(staged_user_events: DataFrame) -> DataFrame:
    """The users that staging recognises: those with a typed user event."""
    return staged_user_events.select("user_id")


def stage_card_adds(raw: DataFrame, staged_user_events: DataFrame) -> DataFrame:
    return restrict_to_known(_columns(raw, "card_adds"), known_users(staged_user_events), ["user_id"])


def stage_card_removals(raw: DataFrame, staged_user_events: DataFrame) -> DataFrame:
    return restrict_to_known(_columns(raw, "card_removals"), known_users(staged_user_events), ["user_id"])


def stage_transactions(raw: DataFrame, staged_user_events: DataFrame) -> DataFrame:
    return restrict_to_known(_columns(raw, "transactions"), known_users(staged_user_events), ["user_id"])


def unknown_user_rows(raw: DataFrame, staged_user_events: DataFrame, source: str) -> DataFrame:
    """Rows that staging drops: NULL user or a user without typed user events."""
    known = known_users(staged_user_events).where(F.col("user_id").isNotNull())
    rows = raw.select(F.lit(source).alias("source"), "event_id", "user_id", "event_date_time")
    return drop_known(rows, known, ["user_id"])


def stage_status_changes(raw: DataFrame) -> DataFrame:
    return _columns(raw, "status_changes")


def stage_vouchers(raw: DataFrame) -> DataFrame:
    return _columns(raw, "vouchers")


def stage_loyalty_cards(raw: DataFrame) -> DataFrame:
    return _columns(raw, "loyalty_cards")


def stage_card_ownership(raw: DataFrame) -> DataFrame:
    return _columns(raw, "card_ownership")


def stage_calendar(raw: DataFrame) -> DataFrame:
    return _columns(raw, "calendar")


def stage_api_calls(raw: DataFrame) -> DataFrame:
    return _columns(raw, "api_calls")


def stage_status_lookup(raw: DataFrame) -> DataFrame:
    return raw


def stage_receipt_lines(raw: DataFrame) -> DataFrame:
    return _columns(raw, "receipt_lines")


def stage_users(raw: DataFrame) -> DataFrame:
    """The user dimension, deleted accounts included; no report reads it."""
    return _columns(raw, "users")


class SourceTables:
    """Raw and staged sources of one source folder.

    Raw frames are read with their declared schemas; staged frames are built
    lazily on first use and shared by every report built from this object.
    ``location`` is a folder or, with ``read_source_table``, a catalog schema.
    In the given session, unions no longer keep the partitions of their inputs,
    because reports that stack staged frames could fail on large sources, and
    shuffled data is dealt to more tasks the larger the sources that were read
    (``keep_tasks_small``).
    """

    def __init__(self, spark: SparkSession, location: str,
                 read: Callable[[SparkSession, str, str], DataFrame] = read_source):
        self.spark = spark
        self.location = location
        self._read = read
        self._raw: dict[str, DataFrame] = {}
        self._bytes = 0
        spark.conf.set(SHARED_BY_UNION_CONF, "false")
        keep_tasks_small(spark)

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = self._read(self.spark, name, self.location)
            self._bytes += size_of_files(self.spark, self._raw[name].inputFiles())
            keep_tasks_small(self.spark, self._bytes)
        return self._raw[name]

    @cached_property
    def user_events(self) -> DataFrame:
        return stage_user_events(self.raw("user_events"))

    @cached_property
    def card_adds(self) -> DataFrame:
        return stage_card_adds(self.raw("card_adds"), self.user_events)

    @cached_property
    def card_removals(self) -> DataFrame:
        return stage_card_removals(self.raw("card_removals"), self.user_events)

    @cached_property
    def transactions(self) -> DataFrame:
        return stage_transactions(self.raw("transactions"), self.user_events)

    @cached_property
    def status_changes(self) -> DataFrame:
        return stage_status_changes(self.raw("status_changes"))

    @cached_property
    def vouchers(self) -> DataFrame:
        return stage_vouchers(self.raw("vouchers"))

    @cached_property
    def loyalty_cards(self) -> DataFrame:
        return stage_loyalty_cards(self.raw("loyalty_cards"))

    @cached_property
    def card_ownership(self) -> DataFrame:
        return stage_card_ownership(self.raw("card_ownership"))

    @cached_property
    def calendar(self) -> DataFrame:
        return stage_calendar(self.raw("calendar"))

    @cached_property
    def api_calls(self) -> DataFrame:
        return stage_api_calls(self.raw("api_calls"))

    @cached_property
    def status_lookup(self) -> DataFrame:
        return stage_status_lookup(self.raw("status_lookup"))

    @cached_property
    def receipt_lines(self) -> DataFrame:
        return stage_receipt_lines(self.raw("receipt_lines"))

    @cached_property
    def users(self) -> DataFrame:
        return stage_users(self.raw("users"))


# DuckDB statements stating each staged source over the raw tables.
_KNOWN_USERS = "(SELECT user_id FROM user_events WHERE event_type IS NOT NULL)"
STAGE_USER_EVENTS_SQL = "SELECT * FROM user_events WHERE event_type IS NOT NULL"
STAGE_CARD_ADDS_SQL = f"SELECT * FROM card_adds WHERE user_id IN {_KNOWN_USERS}"
STAGE_CARD_REMOVALS_SQL = f"SELECT * FROM card_removals WHERE user_id IN {_KNOWN_USERS}"
STAGE_TRANSACTIONS_SQL = f"SELECT * FROM transactions WHERE user_id IN {_KNOWN_USERS}"
STAGE_STATUS_CHANGES_SQL = "SELECT * FROM status_changes"
STAGE_VOUCHERS_SQL = "SELECT * FROM vouchers"
STAGE_LOYALTY_CARDS_SQL = "SELECT * FROM loyalty_cards"
STAGE_CARD_OWNERSHIP_SQL = "SELECT * FROM card_ownership"
STAGE_CALENDAR_SQL = "SELECT * FROM calendar"
STAGE_API_CALLS_SQL = "SELECT * FROM api_calls"
STAGE_STATUS_LOOKUP_SQL = "SELECT * FROM status_lookup"
STAGE_USERS_SQL = "SELECT * FROM users"
