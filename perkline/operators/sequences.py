"""Operators over the ordered events of one key.

They all use one window specification per key and order, so Spark sorts each
key's rows once and evaluates every expression in that pass.  Anything that
looks at "all later rows" is phrased so it needs no frame that ends at
UNBOUNDED FOLLOWING (which Spark re-evaluates per row): either a whole-key
aggregate compared with the row's position, or a running frame over the
reversed order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence[str | Column], descending: bool = False) -> list[Column]:
    cols = []
    for c in order:
        col = F.col(c) if isinstance(c, str) else c
        cols.append(col.desc_nulls_last() if descending else col.asc_nulls_first())
    return cols


def ordered(keys: Sequence[str], order: Sequence[str | Column], descending: bool = False):
    return Window.partitionBy(*keys).orderBy(*_order(order, descending))


def position(keys: Sequence[str], order: Sequence[str | Column]) -> Column:
    """1-based position of the row in its key's total order."""
    return F.row_number().over(ordered(keys, order))


def with_eventually(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    condition: Column, name: str) -> DataFrame:
    """Add ``name``: true when some strictly later row of the key meets
    ``condition``; never NULL.

    The position of the last row meeting the condition is a whole-key
    aggregate over the already sorted key, compared with the row's own
    position.  ``order`` must be a total order.
    """
    whole = Window.partitionBy(*keys)
    out = df.withColumn("_pos", position(keys, order))
    out = out.withColumn("_last_match", F.max(F.when(condition, F.col("_pos"))).over(whole))
    return (out.withColumn(name, F.coalesce(F.col("_last_match") > F.col("_pos"), F.lit(False)))
               .drop("_pos", "_last_match"))


def last_where(keys: Sequence[str], order: Sequence[str | Column], condition: Column,
               value: Column, include_current: bool = True) -> Column:
    """``value`` of the latest row at or before this one (or strictly before) meeting ``condition``."""
    end = Window.currentRow if include_current else -1
    w = ordered(keys, order).rowsBetween(Window.unboundedPreceding, end)
    return F.last(F.when(condition, value), ignorenulls=True).over(w)


def episodes(df: DataFrame, keys: Sequence[str], ts: str, ends: Column, name: str = "episode") -> DataFrame:
    """Number runs of events per key, each closed by a row meeting ``ends``.

    A row's episode is the number of closing rows at or before its timestamp
    (ties included), less one if the row itself closes: rows before the first
    close and that close are episode 0, the rows after it episode 1, and so on.
    Closing rows sharing a timestamp share one episode.  Counted per key and
    day with the earlier days' totals carried in, so a key shared by most rows
    (a NULL reference) is still spread over many tasks.
    """
    from perkline.operators.bucketed import bucketed_window, time_bucket

    counted = bucketed_window(df, keys, [ts], time_bucket(ts), running_counts={"_closes": ends})
    return counted.withColumn(name, (F.col("_closes") - F.when(ends, 1).otherwise(0)).cast("long")).drop("_closes")


def state_changes(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], state: str,
                  previous: str = "previous_state") -> DataFrame:
    """Keep rows whose state differs from the previous row's (or that have no previous row); NULL is a state."""
    w = ordered(keys, order)
    return (df.withColumn(previous, F.lag(state).over(w))
              .withColumn("_first", F.row_number().over(w) == 1)
              .where(F.col("_first") | ~F.col(previous).eqNullSafe(F.col(state))).drop("_first"))


def last_per_period(df: DataFrame, keys: Sequence[str], ts: str, period: Column | None = None) -> DataFrame:
    """Keep the rows at the latest timestamp of each key (and period, if given); ties all stay."""
    part = [*keys] + ([period] if period is not None else [])
    w = Window.partitionBy(*part)
    return df.withColumn("_latest", F.max(ts).over(w)).where(F.col(ts) == F.col("_latest")).drop("_latest")


def inherit_from_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                          keep_when: Column, predecessor: Column, columns: Sequence[str]) -> DataFrame:
    """Keep a row meeting ``keep_when`` only right after a row meeting
    ``predecessor``, copying ``columns`` from that predecessor; other rows stay.  A NULL condition is not met."""
    w = ordered(keys, order)
    keep_when = F.coalesce(keep_when, F.lit(False))
    out = df.withColumn("_prev_ok", F.lag(predecessor).over(w))
    for c in columns:
        out = out.withColumn(f"_prev_{c}", F.lag(c).over(w))
    out = out.where(~keep_when | F.coalesce(F.col("_prev_ok"), F.lit(False)))
    out = out.withColumns({c: F.when(keep_when, F.col(f"_prev_{c}")).otherwise(F.col(c)) for c in columns})
    return out.drop("_prev_ok", *[f"_prev_{c}" for c in columns])
