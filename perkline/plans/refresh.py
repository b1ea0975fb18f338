"""Refresh jobs: rebuild and store the reports.

``full_refresh``       the deployed run: every report, each replaced whole
``refresh_one_mart``   rebuild one report from the sources and the stored
                       reports it reads, leaving the others untouched
``catalog_refresh``    the same on named tables: sources are found by schema and
                       name, reports are published under theirs
``incremental_refresh`` rebuild only the reports whose inputs changed since
                       the last run, so the stored tables equal a full rebuild

Staged sources and shared timelines are exposed as temporary views and kept
in memory (spilling to disk) for the run, never stored.  Reports that read
other reports read the stored upstream tables, which also cuts their lineage.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perkline.plans.builder import ReportBuilder
from perkline.plans.lapse import lapse_risk
from perkline.settings import DEPLOYMENT, ReportSettings
from perkline.sources.monitoring import schema_changes
from perkline.sources.readers import read_source_table
from perkline.sources.schemas import SOURCE_NAMES
from perkline.sources.sinks import publish_table, publish_view, read_mart, write_mart
from perkline.sources.staging import SourceTables


@dataclass(frozen=True)
class Mart:
    area: str
    table: str
    report: str
    sources: tuple[str, ...]
    upstream: tuple[str, ...] = ()


_EVENTS = ("user_events", "card_adds", "card_removals", "transactions", "loyalty_cards")
MARTS: tuple[Mart, ...] = (
    Mart("dashboards_non_anon", "user_status", "user_status_history", _EVENTS),
    Mart("dashboards_non_anon", "user_loyalty_plan_status", "plan_status_history", _EVENTS),
    Mart("dashboards_non_anon", "voucher_attribution", "voucher_attribution",
         ("vouchers", "card_ownership", "loyalty_cards")),
    Mart("dashboards_anon", "voucher_pseudonymised", "voucher_pseudonymised",
         ("user_events", "card_adds"), ("voucher_attribution",)),
    Mart("dashboards_anon", "card_errors", "card_errors",
         ("status_changes", "loyalty_cards", "status_lookup", "user_events", "card_adds")),
    Mart("dashboards_anon", "card_journey_daily", "card_journey_daily",
         ("card_adds", "card_removals", "user_events", "loyalty_cards")),
    Mart("dashboards_anon", "card_journey_snapshot", "card_journey_snapshot",
         ("card_adds", "card_removals", "user_events", "loyalty_cards", "calendar")),
    Mart("dashboards_anon", "card_journey_combined", "card_journey_combined", (),
         ("card_journey_daily", "card_journey_snapshot")),
    Mart("dashboards_anon", "transactions_enriched", "transactions_enriched",
         ("transactions", "user_events", "card_adds", "loyalty_cards")),
    Mart("dashboards_anon", "user_registrations_daily", "user_registrations_daily", ("user_events",)),
    Mart("dashboards_anon", "user_status_snapshot", "user_status_snapshot", ("calendar",), ("user_status",)),
    Mart("dashboards_anon", "plan_registrations_daily", "plan_registrations_daily", (),
         ("user_loyalty_plan_status",)),
    Mart("dashboards_anon", "plan_status_snapshot", "plan_status_snapshot", ("calendar",),
         ("user_loyalty_plan_status",)),
    Mart("dashboards_anon", "card_holders_running", "card_holders_running",
         ("user_events", "card_adds", "card_removals", "calendar")),
    Mart("finance", "revenue_active_members", "revenue_active_members", ("transactions", "user_events")),
    Mart("finance", "revenue_new_cards", "revenue_new_cards", ("card_adds", "user_events")),
    Mart("partner", "api_response_histogram", "api_response_histogram", ("api_calls", "calendar")),
    Mart("partner", "partner_card_journeys", "partner_card_journeys",
         ("card_adds", "card_removals", "user_events", "loyalty_cards", "calendar")),
    Mart("partner", "retry_funnel", "retry_funnel", ("card_adds", "user_events")),
    Mart("partner", "partner_plan_snapshot", "partner_plan_snapshot",
         ("user_events", "card_adds", "card_removals", "loyalty_cards", "calendar")),
    Mart("partner", "partner_user_snapshot", "partner_user_snapshot",
         ("user_events", "card_adds", "card_removals", "loyalty_cards", "calendar")),
    Mart("partner", "partner_card_holders", "partner_card_holders",
         ("user_events", "card_adds", "card_removals", "loyalty_cards", "calendar")),
)
BY_TABLE = {m.table: m for m in MARTS}
BY_REPORT = {m.report: m for m in MARTS}

# Which builder input a stored upstream table replaces.
_UPSTREAM_INPUT = {
    "user_status": "user_status_history",
    "user_loyalty_plan_status": "plan_status_history",
    "voucher_attribution": "voucher_attribution",
    "card_journey_daily": "card_journey_daily",
    "card_journey_snapshot": "card_journey_snapshot",
}

SHARED = ("user_brands", "user_timeline", "partner_timeline", "journey_events")
JOURNEYS = ("join_journey_events", "link_journey_events")
STAGED = ("user_events", "card_adds", "card_removals", "transactions", "status_changes", "vouchers",
          "loyalty_cards", "card_ownership", "calendar", "api_calls", "status_lookup")

RESULT_SCHEMA = T.StructType([T.StructField("area", T.StringType()), T.StructField("table_name", T.StringType()),
                              T.StructField("row_count", T.LongType())])


def _use_stored(builder: ReportBuilder, spark: SparkSession, warehouse: str, mart: Mart) -> None:
    for up in mart.upstream:
        stored = read_mart(spark, warehouse, BY_TABLE[up].area, up)
        builder.__dict__[_UPSTREAM_INPUT[up]] = stored


def _expose(builder: ReportBuilder) -> list[DataFrame]:
    cached = []
    for name in STAGED:
        publish_view(getattr(builder.src, name), f"staged_{name}")
    for name in SHARED:
        df = getattr(builder, name).persist(StorageLevel.MEMORY_AND_DISK)
        builder.__dict__[name] = df
        publish_view(df, name)
        cached.append(df)
    for name in JOURNEYS:
        publish_view(getattr(builder, name), name)
    return cached


def _write(spark: SparkSession, builder: ReportBuilder, warehouse: str, marts: Iterable[Mart],
           publish: bool = False) -> list[tuple]:
    written = []
    for mart in marts:
        _use_stored(builder, spark, warehouse, mart)
        df = getattr(builder, mart.report)
        path = write_mart(df, warehouse, mart.area, mart.table)
        stored = spark.table(publish_table(spark, mart.area, mart.table, path)) if publish else spark.read.parquet(path)
        written.append((mart.area, mart.table, stored.count()))
    return written


def _ordered(marts: Iterable[Mart]) -> list[Mart]:
    """Upstream reports before the reports that read them."""
    chosen = list(marts)
    return [m for m in chosen if not m.upstream] + [m for m in chosen if m.upstream]


def full_refresh(spark: SparkSession, source_dir: str, warehouse: str,
                 settings: ReportSettings = DEPLOYMENT) -> DataFrame:
    """Build all 22 reports from the sources and replace each stored table.

    Fact rows of unknown users are stored apart, see ``write_quarantine``.
    Returns one row per written table with its stored row count.  Running it
    twice on the same sources gives the same tables; after an interrupted run
    a rerun replaces every table as a clean run would.
    """
    return _refresh_all(spark, ReportBuilder.open(spark, source_dir, settings), warehouse, publish=False)


def catalog_refresh(spark: SparkSession, source_schema: str, warehouse: str,
                    settings: ReportSettings = DEPLOYMENT) -> DataFrame:
    """Build all reports from the tables of a catalog schema and publish each as ``area.table``.

    A report published before is exchanged in one step once its new rows are
    complete: queries get all old or all new rows, and a report that cannot be
    built keeps its old ones.  The reports' files go below ``warehouse``.
    """
    sources = SourceTables(spark, source_schema, read_source_table)
    return _refresh_all(spark, ReportBuilder(sources, settings), warehouse, publish=True)


def _refresh_all(spark: SparkSession, builder: ReportBuilder, warehouse: str, publish: bool) -> DataFrame:
    cached = _expose(builder)
    try:
        written = _write(spark, builder, warehouse, _ordered(MARTS), publish)
    finally:
        for df in cached:
            df.unpersist()
    write_quarantine(builder, warehouse)
    _save_manifest(spark, builder, warehouse, builder.settings)
    return spark.createDataFrame(written, RESULT_SCHEMA)


def refresh_one_mart(spark: SparkSession, source_dir: str, warehouse: str, report: str,
                     settings: ReportSettings = DEPLOYMENT) -> DataFrame:
    """Rebuild one stored report (by table or report name) and leave the others untouched.

    Reports it depends on are read from their stored tables, not rebuilt;
    ``MissingReport`` is raised when one of them has not been stored.
    """
    mart = BY_TABLE.get(report) or BY_REPORT.get(report)
    if mart is None:
        raise KeyError(f"unknown report {report!r}")
    builder = ReportBuilder.open(spark, source_dir, settings)
    written = _write(spark, builder, warehouse, [mart])
    return spark.createDataFrame(written, RESULT_SCHEMA)


# Incremental refresh --------------------------------------------------------

MANIFEST = "_manifest"


def source_fingerprints(builder: ReportBuilder) -> DataFrame:
    """Per raw source: its number of files and a checksum of their names, sizes and times.  No file is opened."""
    found = []
    for name in SOURCE_NAMES:
        paths = builder.src.raw(name).inputFiles()
        if paths:
            files = builder.src.spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
            checksum = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).cast("string")
            found.append(files.agg(F.lit(name).alias("source"), F.count("*").alias("files"), checksum.alias("checksum")))
    return reduce(DataFrame.unionByName, found)


def _settings_key(settings: ReportSettings) -> str:
    return json.dumps({k: str(v) for k, v in settings.__dict__.items()}, sort_keys=True)


def _save_manifest(spark: SparkSession, builder: ReportBuilder, warehouse: str, settings: ReportSettings) -> None:
    fp = source_fingerprints(builder).withColumn("settings", F.lit(_settings_key(settings)))
    write_mart(fp, warehouse, MANIFEST, "sources")


def _changed_sources(spark: SparkSession, builder: ReportBuilder, warehouse: str,
                     settings: ReportSettings) -> set[str] | None:
    """Sources whose fingerprint differs from the last run; None if everything must be rebuilt."""
    try:
        before = read_mart(spark, warehouse, MANIFEST, "sources")
    except FileNotFoundError:
        return None
    rows = before.collect()
    if any(r["settings"] != _settings_key(settings) for r in rows):
        return None
    old = {r["source"]: (r["files"], r["checksum"]) for r in rows}
    new = {r["source"]: (r["files"], r["checksum"]) for r in source_fingerprints(builder).collect()}
    return {s for s in old.keys() | new.keys() if old.get(s) != new.get(s)}


def incremental_refresh(spark: SparkSession, source_dir: str, warehouse: str,
                        settings: ReportSettings = DEPLOYMENT) -> DataFrame:
    """Bring the stored reports up to date with grown sources.

    Late rows can change any earlier day of a status history or snapshot, so
    a report is never patched in place: every report that reads a changed
    source, or a rebuilt report, is rebuilt whole, and the others are left
    as they are.  The stored tables therefore equal a full rebuild.  Returns
    each report with its stored row count and whether it was rebuilt.
    """
    builder = ReportBuilder.open(spark, source_dir, settings)
    changed = _changed_sources(spark, builder, warehouse, settings)
    if changed is None:
        chosen = list(MARTS)
    else:
        rebuilt: set[str] = set()
        chosen = []
        for mart in _ordered(MARTS):
            if set(mart.sources) & changed or set(mart.upstream) & rebuilt:
                chosen.append(mart)
                rebuilt.add(mart.table)
    cached = _expose(builder) if chosen else []
    try:
        written = {(a, t): n for a, t, n in _write(spark, builder, warehouse, _ordered(chosen))}
    finally:
        for df in cached:
            df.unpersist()
    if chosen:
        write_quarantine(builder, warehouse)
    _save_manifest(spark, builder, warehouse, settings)
    rows = []
    for mart in MARTS:
        key = (mart.area, mart.table)
        if key in written:
            rows.append((mart.area, mart.table, written[key], True))
        else:
            rows.append((mart.area, mart.table, read_mart(spark, warehouse, mart.area, mart.table).count(), False))
    schema = T.StructType([*RESULT_SCHEMA.fields, T.StructField("rebuilt", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def write_quarantine(builder: ReportBuilder, warehouse: str) -> str:
    """Store the fact rows that staging drops for an unknown user, apart from
    the reports, so they can be inspected and replayed once the user is known."""
    return write_mart(builder.unknown_user_rows, warehouse, "quarantine", "unknown_user_rows")


QUALITY = "quality"


def run_source_tests(spark: SparkSession, source_dir: str, warehouse: str, settings: ReportSettings = DEPLOYMENT) -> DataFrame:
    """Run every data test on the sources and store the results.

    Pass what it returns to ``require_passes`` to stop a deployment whose sources fail.
    """
    write_mart(ReportBuilder.open(spark, source_dir, settings).source_tests, warehouse, QUALITY, "source_tests")
    return read_mart(spark, warehouse, QUALITY, "source_tests")


def monitor_sources(spark: SparkSession, source_dir: str, warehouse: str, settings: ReportSettings = DEPLOYMENT) -> DataFrame:
    """Store what the sources delivered per day, and their changed columns; returns the daily measurements.

    Columns come first: a source without a column that is needed stops the measurements.
    """
    write_mart(schema_changes(spark, source_dir), warehouse, QUALITY, "schema_changes")
    write_mart(ReportBuilder.open(spark, source_dir, settings).source_monitoring, warehouse, QUALITY, "source_monitoring")
    return read_mart(spark, warehouse, QUALITY, "source_monitoring")


def score_lapse_risk(spark: SparkSession, source_dir: str, warehouse: str, settings: ReportSettings = DEPLOYMENT) -> DataFrame:
    """Store the risk of each current buyer to stop, and how good such risks were for the latest period whose end is known."""
    raw = ReportBuilder.open(spark, source_dir, settings).src.raw
    risks, reached = lapse_risk(raw("transactions"), raw("user_events"), settings.lapse_as_of, settings.lapse_days)
    write_mart(reached, warehouse, QUALITY, "lapse_risk")
    write_mart(risks, warehouse, "campaigns", "lapse_risk")
    return read_mart(spark, warehouse, "campaigns", "lapse_risk")
