"""Operators for entity life cycles: opening and closing events, anchors,
recency of event kinds, inactivity timers and running balances."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkline.functions.time import days_between
from perkline.operators.bucketed import Matching, bucketed_window, time_bucket


def pair_open_close(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, kind: str,
                    open_kind: str, close_kind: str, open_label: str, close_label: str,
                    label: str = "event") -> DataFrame:
    """Keep an opening event followed by a closing one or by nothing, and that close.

    Over each key's events ordered by ``ts`` then ``tiebreak``, an
    ``open_kind`` row is kept (as ``open_label``) only when the next row is a
    ``close_kind`` row or there is none; that next row is kept as
    ``close_label`` at its own time and id.  Every other opening or closing
    row is dropped, so an open-other-close sequence yields nothing.  The next
    row is found per key and day (``bucketed_window``).
    """
    nxt = bucketed_window(
        df.select(*keys, ts, tiebreak, kind), keys, [ts, tiebreak], time_bucket(ts),
        leads={"_next_kind": F.col(kind), "_next_ts": F.col(ts), "_next_id": F.col(tiebreak),
               "_has_next": F.lit(1)})
    opened = nxt.where((F.col(kind) == open_kind)
                       & (F.col("_has_next").isNull() | (F.col("_next_kind") == close_kind)))
    pair = F.array(
        F.struct(F.col(ts).alias(ts), F.col(tiebreak).alias(tiebreak), F.lit(open_label).alias(label)),
        F.when(F.col("_next_kind") == close_kind,
               F.struct(F.col("_next_ts").alias(ts), F.col("_next_id").alias(tiebreak),
                        F.lit(close_label).alias(label))))
    return opened.select(*keys, F.inline(F.filter(pair, lambda x: x.isNotNull())))


def fan_out_to_prior(events: DataFrame, anchors: DataFrame, keys: Sequence[str], ts: str,
                     columns: Sequence[str]) -> DataFrame:
    """Copy each event once per anchor with equal keys and a strictly earlier time.

    Each copy takes the anchor's ``columns``; an event without such an anchor
    stays once with those columns NULL.  Keys match by plain equality, so a
    NULL key never finds an anchor.  The join is an equi-join on the keys with
    a residual time filter; a hot key on the event side is split by adaptive
    skew-join handling.
    """
    a = anchors.select(*[F.col(k).alias(f"_a_{k}") for k in keys], F.col(ts).alias("_a_ts"),
                       *[F.col(c).alias(f"_a_{c}") for c in columns])
    cond = [F.col(k) == F.col(f"_a_{k}") for k in keys] + [F.col("_a_ts") < F.col(ts)]
    joined = events.drop(*columns).join(a, cond, "left")
    return joined.select(*[c for c in events.columns if c not in columns],
                         *[F.col(f"_a_{c}").alias(c) for c in columns]).select(*events.columns)


def event_recency(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str,
                  since: Mapping[str, Column] | None = None,
                  until: Mapping[str, Column] | None = None) -> DataFrame:
    """Calendar days since the latest row of a kind (this row included) and
    until the nearest later row of a kind (this row excluded); NULL if none.

    ``order`` must be a total order starting with ``ts``.  Evaluated per key
    and day with the day borders carried (``bucketed_window``).
    """
    since, until = dict(since or {}), dict(until or {})
    t = F.col(ts)
    marked = bucketed_window(
        df, keys, order, time_bucket(ts),
        last_matching={f"_since_{n}": Matching(c, t) for n, c in since.items()},
        next_matching={f"_until_{n}": Matching(c, t) for n, c in until.items()})
    out = marked.withColumns({**{n: days_between(f"_since_{n}", t) for n in since},
                              **{n: days_between(t, f"_until_{n}") for n in until}})
    return out.drop(*[f"_since_{n}" for n in since], *[f"_until_{n}" for n in until])


def inactivity_timers(df: DataFrame, ts: str, kind: str, fires: Column, timer_kind: Column, days: int,
                      reset: Mapping[str, Column] | None = None) -> DataFrame:
    """Emit, after each row where ``fires`` holds, a synthetic row ``days`` later.

    The synthetic row copies the source row, with its time moved by ``days``
    (keeping the time of day), its ``kind`` set to ``timer_kind`` and the
    ``reset`` columns replaced.  Source row and timer come out of one
    ``inline``, so the input is read once and keeps its partitioning.
    """
    reset = dict(reset or {})
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    timer_fields = []
    for c in cols:
        if c == ts:
            timer_fields.append(F.timestamp_add("DAY", F.lit(days), F.col(ts)).alias(c))
        elif c == kind:
            timer_fields.append(timer_kind.alias(c))
        elif c in reset:
            timer_fields.append(reset[c].alias(c))
        else:
            timer_fields.append(F.col(c).alias(c))
    timer = F.when(fires, F.struct(*timer_fields))
    return df.select(F.inline(F.filter(F.array(row, timer), lambda x: x.isNotNull())))


def running_balance(changes: DataFrame, dims: Sequence[str], date: str, plus: str, minus: str,
                    change: str, total: str) -> DataFrame:
    """Daily starts minus ends (``change``) and their running sum (``total``) per ``dims``.

    ``changes`` holds at most one row per day and group; the running sum is a
    window over that already aggregated table.
    """
    w = Window.partitionBy(*dims).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = changes.withColumn(change, (F.col(plus) - F.col(minus)).cast("long"))
    return out.withColumn(total, F.sum(change).over(w).cast("long"))
