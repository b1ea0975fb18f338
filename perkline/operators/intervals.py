"""Validity intervals and daily stock and flow.

The daily reports share one shape: an event log becomes half-open date
intervals ``[valid_from, valid_to)`` per entity, and a report counts, per day,
how many intervals cover it (stock) or start on it (flow).

Counting coverage by joining intervals to the calendar with a range predicate
costs intervals x days and plans as a nested-loop join.  ``daily_stock``
instead emits +1 at each interval's start and -1 at its end, aggregates the
deltas per group and day (map-side combined, so the shuffle carries at most
one row per group, day and task), takes a running sum over the change days of
each group and expands each constant stretch into days.  The only large input
is scanned once and never shuffled whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkline.functions.keys import null_safe_join_condition

COVERING = "_covering"


def to_intervals(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str,
                 start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Turn events into half-open date intervals.

    Per key (NULL is a value), ordered by ``order`` (which must start with
    ``ts``), each row covers the days from its own date up to, excluding, the
    next row's date; the last row's interval is open (``end`` NULL).  The next
    row is found per key and day, so one huge key does not sit in one task.
    """
    from perkline.operators.bucketed import bucketed_window, time_bucket

    dated = df.withColumn(start, F.to_date(F.col(ts)))
    return bucketed_window(dated, keys, order, time_bucket(ts), leads={end: F.col(start)})


def bounded_calendar(calendar: DataFrame, last_day: dt.date, first_day: Column | dt.date | None = None,
                     date_col: str = "date") -> DataFrame:
    """Calendar days up to ``last_day`` inclusive, optionally from ``first_day``.

    The calendar is a fixed dimension of one row per day, so it is broadcast.
    Gaps in it are respected by every operator that expands days.
    """
    days = calendar.select(F.col(date_col).alias("date")).where(F.col("date") <= F.lit(last_day))
    if first_day is not None:
        days = days.where(F.col("date") >= (first_day if isinstance(first_day, Column) else F.lit(first_day)))
    return F.broadcast(days.distinct())


def daily_stock(intervals: DataFrame, days: DataFrame, dims: Sequence[str],
                measures: Mapping[str, Column], last_day: dt.date,
                start: str = "valid_from", end: str = "valid_to",
                keep_uncounted: bool = True) -> DataFrame:
    """Count, per calendar day and group, the intervals covering that day.

    ``measures`` maps an output column to a boolean condition on the interval
    row; each measure counts covering intervals meeting it.  A day is emitted
    for a group when at least one interval of the group covers it (also one
    that meets no measure, unless ``keep_uncounted`` is False), and only if it
    is in ``days`` and not after ``last_day``.  An interval covers ``d`` when
    ``start <= d < end``; a NULL end is open.
    """
    stop = F.lit(last_day + dt.timedelta(days=1))
    flags = {name: F.when(cond, 1).otherwise(0) for name, cond in measures.items()}
    if keep_uncounted:
        flags[COVERING] = F.lit(1)
    else:
        flags[COVERING] = F.greatest(*flags.values()) if len(flags) > 1 else list(flags.values())[0]
    clipped = (intervals
               .select(*dims, F.col(start).alias("_s"),
                       F.least(F.coalesce(F.col(end), stop), stop).alias("_e"),
                       *[f.alias(n) for n, f in flags.items()])
               .where(F.col("_s") < F.col("_e")))
    names = list(flags)
    deltas = clipped.select(
        *dims,
        F.explode(F.array(
            F.struct(F.col("_s").alias("day"), *[F.col(n).alias(n) for n in names]),
            F.struct(F.col("_e").alias("day"), *[(-F.col(n)).alias(n) for n in names]),
        )).alias("_d"),
    ).select(*dims, "_d.*").where(F.col("day") <= F.lit(last_day))
    changes = deltas.groupBy(*dims, "day").agg(*[F.sum(n).alias(n) for n in names])
    w = Window.partitionBy(*dims).orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = (changes
                 .select(*dims, "day",
                         F.lead("day").over(w).alias("_next"),
                         *[F.sum(n).over(running).alias(n) for n in names])
                 .where(F.col(COVERING) > 0))
    expanded = stretches.select(
        *dims,
        F.explode(F.sequence(F.col("day"),
                             F.date_sub(F.coalesce(F.col("_next"), stop), 1))).alias("date"),
        *names)
    return (expanded.join(days, "date", "left_semi")
                    .select("date", *dims, *[F.col(n).cast("long").alias(n) for n in measures]))


def merge_overlaps(intervals: DataFrame, keys: Sequence[str],
                   start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Merge the overlapping or touching intervals of each key into one.

    Each interval adds one on its first day and takes one away on its end
    (NULL: open).  Summed per key and day, the running total leaves zero where
    a merged interval starts and returns to zero where it ends.  A key has at
    most one row per day then, however many intervals it had.  Intervals that
    cover no day, or have no start, are dropped.
    """
    far = F.lit(dt.date(9999, 12, 31))
    covering = intervals.select(*keys, F.col(start).alias("_s"), F.coalesce(F.col(end), far).alias("_e"))
    changes = (covering.where(F.col("_s") < F.col("_e"))
               .select(*keys, F.inline(F.array(F.struct(F.col("_s").alias(start), F.lit(1).alias("_n")),
                                               F.struct(F.col("_e").alias(start), F.lit(-1).alias("_n")))))
               .groupBy(*keys, start).agg(F.sum("_n").alias("_n"))
               .where(F.col("_n") != 0))
    days = Window.partitionBy(*keys).orderBy(start)
    total = F.sum("_n").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    borders = (changes.withColumn("_total", total)
               .where((F.col("_total") == 0) | (F.col("_total") == F.col("_n")))
               .withColumn(end, F.lead(start).over(days)))
    return borders.where(F.col("_total") > 0).select(
        *keys, start, F.when(F.col(end) != far, F.col(end)).alias(end))


def daily_distinct_stock(intervals: DataFrame, days: DataFrame, dims: Sequence[str], entity: str,
                         measure: str, last_day: dt.date,
                         start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Count, per day and group, the distinct entities with a covering interval.

    Distinct counts are not additive, so each entity's intervals within a
    group are merged first; the merged intervals of one entity never overlap,
    and ``daily_stock`` then counts each entity at most once per day.  NULL
    entities keep the day covered but count 0.
    """
    keys = [*dims, entity]
    valid = intervals.where(F.col(start).isNotNull())
    merged = merge_overlaps(valid, keys, start, end)
    return daily_stock(merged, days, dims, {measure: F.col(entity).isNotNull()}, last_day, start, end)


def daily_flow(events: DataFrame, date: Column, dims: Sequence[str],
               measures: Mapping[str, Column]) -> DataFrame:
    """Per day and group, aggregate conditional counts (any aggregate columns)."""
    return (events.withColumn("date", date)
                  .groupBy("date", *dims)
                  .agg(*[agg.alias(name) for name, agg in measures.items()]))


def merge_measures(left: DataFrame, right: DataFrame, join_keys: Sequence[str],
                   carried_keys: Sequence[str] = (), null_safe: bool = False) -> DataFrame:
    """Align two measure tables on their keys; gaps in either side become 0.

    Keys (``join_keys`` plus any ``carried_keys`` such as a column not used to
    match) are taken from the left side first.  Plain equality is used unless
    ``null_safe``: then a NULL key pairs with a NULL key.
    """
    l_cols = [c for c in left.columns if c not in (*join_keys, *carried_keys)]
    r_cols = [c for c in right.columns if c not in (*join_keys, *carried_keys)]
    lk, rk = left.alias("_l"), right.alias("_r")
    if null_safe:
        cond = null_safe_join_condition("_l", "_r", join_keys)
    else:
        cond = [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in join_keys]
    joined = lk.join(rk, cond, "full_outer")
    keys = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in (*join_keys, *carried_keys)]
    return joined.select(*keys,
                         *[F.coalesce(F.col(f"_l.{c}"), F.lit(0)).cast("long").alias(c) for c in l_cols],
                         *[F.coalesce(F.col(f"_r.{c}"), F.lit(0)).cast("long").alias(c) for c in r_cols])
