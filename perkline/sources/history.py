"""Source histories: every event that a source ever delivered, stored once.

A history keeps one folder per month of events, and the latest loads apart.  A load looks for its events only in the months
that it touches and writes only what is new.  Every ``fold_every`` loads, the new rows are folded into their months, so the
number of files follows the volume and not the number of loads.  An index, itself a stored report that is exchanged in one
step, names the folders that count: readers never see half a load, and a load that was stopped is simply repeated.  Folders
that the index has left behind are written over by later loads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perkline.sources.schemas import SCHEMAS
from perkline.sources.sinks import VERSIONS, MissingReport, read_mart, write_mart

#: The sources that deliver events day by day.
DELIVERED = ("user_events", "card_adds", "card_removals", "transactions", "status_changes")
FOLD_EVERY = 31
#: One row per folder that counts.  ``month`` is NULL for a load; ``loads`` and ``through`` are those of the whole history.
INDEX = "folder string, month date, loads long, through date"


def _month() -> Column:
    return F.trunc("event_date_time", "month").alias("month")


def _arrived() -> Column:
    return F.coalesce(F.to_date("inserted_date_time"), F.to_date("event_date_time")).alias("arrived")


def _between(column: str, first: dt.date, last: dt.date) -> Column:
    """Compares the bare column, so that files outside the dates are skipped."""
    start, end = (F.lit(d).cast("timestamp_ntz") for d in (first, last + dt.timedelta(days=1)))
    return (F.col(column) >= start) & (F.col(column) < end)


class SourceHistory:
    """The stored events of one source below ``path``.  One job at a time may load; any number may read."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, fold_every: int = FOLD_EVERY):
        self.spark, self.path, self.schema, self.fold_every = spark, path.rstrip("/"), schema, fold_every

    def read(self) -> DataFrame:
        """All events, with the columns of the source."""
        return self._files(row.folder for row in self._index())

    def through(self) -> dt.date | None:
        """The last arrival date that was loaded; None for a new history."""
        return max((row.through for row in self._index()), default=None)

    def load(self, rows: DataFrame, through: dt.date) -> None:
        """Add a delivery that arrived up to ``through``.  Events stored before are left out, so repeating it changes nothing.

        Of rows with equal ``event_id`` the first to arrive is stored.  Copies share their ``event_date_time``.
        """
        index = self._index()
        if sum(row.month is None for row in index) >= self.fold_every:
            index = self._fold(index)
        months = {row.month for row in rows.select(_month()).distinct().collect()}
        stored = self._files(row.folder for row in index if row.month is None or row.month in months)
        first = F.min(F.struct(_arrived(), F.col("inserted_date_time").alias("at"), F.struct(*self._columns).alias("row")))
        new = (rows.groupBy("event_id").agg(first.alias("first")).select("first.row.*")
               .join(stored.where(_month().isin(months)).select("event_id"), "event_id", "left_anti").select(*self._columns))
        loads = max((row.loads for row in index), default=0)
        # Twice as many folders as the index ever names, so running queries keep theirs.
        folder = f"{self.path}/loads/{loads % (2 * self.fold_every)}"
        new.sortWithinPartitions("event_date_time").write.mode("overwrite").parquet(folder)
        through = max([through, *(row.through for row in index)])
        self._save([*((row.folder, row.month) for row in index), (folder, None)], loads + 1, through)

    def _fold(self, index: list[Row]) -> list[Row]:
        """Write the rows of the latest loads into their months."""
        recent = [row.folder for row in index if row.month is None]
        folders = {row.month: row.folder for row in index if row.month is not None}
        for month in sorted(row.month for row in self._files(recent).select(_month()).distinct().collect()):
            before = folders.get(month)
            turn = (int(before.rsplit("/", 1)[1]) + 1) % VERSIONS if before else 0
            rows = self._files([*recent, *([before] if before else [])])
            last = (month + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
            folders[month] = f"{self.path}/months/{month}/{turn}"
            (rows.where(_between("event_date_time", month, last))
             .repartitionByRange("event_date_time").sortWithinPartitions("event_date_time")
             .write.mode("overwrite").parquet(folders[month]))
        self._save([(folder, month) for month, folder in folders.items()], index[0].loads, index[0].through)
        return self._index()

    @property
    def _columns(self) -> list[str]:
        return self.schema.fieldNames()

    def _files(self, folders: Iterable[str]) -> DataFrame:
        paths = list(folders)
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _index(self) -> list[Row]:
        try:
            return read_mart(self.spark, self.path, "index", "folders").collect()
        except MissingReport:
            return []

    def _save(self, folders: list[tuple[str, dt.date | None]], loads: int, through: dt.date) -> None:
        rows = self.spark.createDataFrame([(folder, month, loads, through) for folder, month in folders], INDEX)
        write_mart(rows.coalesce(1), self.path, "index", "folders")


def source_history(spark: SparkSession, warehouse: str, name: str) -> SourceHistory:
    """The history of the source ``name`` in a warehouse."""
    return SourceHistory(spark, f"{warehouse.rstrip('/')}/history/{name}", SCHEMAS[name])


def load_arrivals(history: SourceHistory, rows: DataFrame, dates_at_once: int = 1) -> None:
    """Load what has arrived since the last load, one arrival date after another.

    A row without ``inserted_date_time`` arrives on the date of its event.  The last date loaded is loaded again, as more may
    have arrived on it since.  ``dates_at_once`` dates share a load: 1 suits a daily run, more catch up with a long backlog.
    """
    since = history.through()
    if since is not None:
        rows = rows.where((F.col("inserted_date_time") >= F.lit(since).cast("timestamp_ntz")) | F.col("inserted_date_time").isNull())
    dates = sorted(row.arrived for row in rows.select(_arrived()).distinct().collect()
                   if since is None or row.arrived >= since)
    for start in range(0, len(dates), dates_at_once):
        first, *_, last = [dates[start], *dates[start:start + dates_at_once]]
        arrived = _between("inserted_date_time", first, last)
        undated = F.col("inserted_date_time").isNull() & _between("event_date_time", first, last)
        history.load(rows.where(arrived | undated), last)


def load_histories(spark: SparkSession, raw: Mapping[str, DataFrame], warehouse: str, dates_at_once: int = 1) -> DataFrame:
    """Load the arrivals of several sources, each into its own history, and return ``stored_events`` of them."""
    histories = {name: source_history(spark, warehouse, name) for name in raw}
    with ThreadPoolExecutor(len(histories)) as pool:
        list(pool.map(lambda name: load_arrivals(histories[name], raw[name], dates_at_once), histories))
    return stored_events({name: history.read() for name, history in histories.items()})


def stored_events(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Events per table and month, how many of them came on a later date than their own, and the last arrival."""
    late = F.to_date("inserted_date_time") > F.to_date("event_date_time")
    return reduce(DataFrame.unionByName, [
        rows.groupBy(F.lit(name).alias("table_name"), _month()).agg(
            F.count("*").alias("events"), F.count_if(late).alias("late_events"), F.max("inserted_date_time").alias("last_arrival"))
        for name, rows in tables.items()])


SOURCE_HISTORY_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, date_trunc('month', event_date_time)::DATE AS month, count(*) AS events,
  count(*) FILTER (WHERE inserted_date_time::DATE > event_date_time::DATE) AS late_events, max(inserted_date_time) AS last_arrival
FROM (SELECT DISTINCT ON (event_id) * FROM {name}
      ORDER BY event_id, coalesce(inserted_date_time::DATE, event_date_time::DATE), inserted_date_time NULLS FIRST)
GROUP BY ALL""" for name in DELIVERED)
