"""Ordered-window computations that stay parallel when one key is huge.

A window partitioned by a key runs each key in one task, so a key holding a
third of the data (an internal test account, a card that flaps between
statuses, the NULL reference shared by most users) would serialise the job.
Here every row also gets a bucket (usually its hour) that never decreases
along the key's order.  The window runs per (key, bucket); a one-row-per-
(key, bucket) summary carries what crosses bucket borders (last row, first
row, last and next matching values, running counts) through a small window
per key over its buckets, and is joined back on (key, bucket).

Each key column becomes a never-NULL (value, is_null) pair, so NULL stays a
value of the key, the join back needs no null-safe predicate, and the local
window and the join share one hash partitioning on (key, bucket).
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bk_bucket"


def time_bucket(ts: str | Column) -> Column:
    """The bucket of a timestamp for ``bucketed_window``: hours since 1970-01-01
    on the wall clock, without a session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.datediff(F.to_date(col), F.lit(dt.date(1970, 1, 1))).cast("long") * F.lit(24) + F.hour(col)


def _placeholder(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.DateType):
        return F.lit(dt.date(1970, 1, 1))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(dt.datetime(1970, 1, 1)).cast(dtype)
    return F.lit(0).cast(dtype)


def key_columns(df: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    """Each key as a never-NULL (value, is_null) pair, so plain equality on the
    pairs treats NULL as a value and partitioning stays on primitive columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for i, k in enumerate(keys):
        out[f"_bk_v{i}"] = F.coalesce(F.col(k), _placeholder(types[k]))
        out[f"_bk_n{i}"] = F.col(k).isNull()
    return out


@dataclass(frozen=True)
class Matching:
    condition: Column
    value: Column
    include_current: bool = True


def _order_cols(order: Sequence[str | Column], descending: bool = False) -> list[Column]:
    out = []
    for c in order:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc_nulls_last() if descending else col.asc_nulls_first())
    return out


def bucketed_window(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                    lags: Mapping[str, Column] | None = None, leads: Mapping[str, Column] | None = None,
                    last_matching: Mapping[str, Matching] | None = None,
                    next_matching: Mapping[str, Matching] | None = None,
                    running_counts: Mapping[str, Column] | None = None,
                    any_later: Mapping[str, Column] | None = None,
                    prior_max: Mapping[str, Column] | None = None) -> DataFrame:
    """Add window columns per key over a total ``order``, computed bucket-wise.

    ``lags`` / ``leads``      value of the previous / next row of the key
    ``last_matching``         value of the latest row at or before (or strictly
                              before) this one meeting a condition
    ``next_matching``         value of the nearest strictly later row meeting one
    ``running_counts``        number of rows meeting a condition whose first
                              order column is at or before this row's (peers
                              included, like a RANGE frame)
    ``any_later``             whether some strictly later row meets a condition
    ``prior_max``             the largest value over strictly earlier rows

    ``bucket`` must not decrease along ``order`` within a key, and rows with
    equal first order column must share a bucket.  ``order`` must be total
    for lags, leads and the matching columns to be deterministic.
    """
    lags, leads = dict(lags or {}), dict(leads or {})
    last_matching, next_matching = dict(last_matching or {}), dict(next_matching or {})
    running_counts, any_later = dict(running_counts or {}), dict(any_later or {})
    prior_max = dict(prior_max or {})
    base = df.columns
    kcols = key_columns(df, keys)
    KEY = list(kcols)
    rows = df.withColumns(kcols).withColumn(BUCKET, bucket)
    # Rows without a time come first.  A bucket that is never NULL also spares
    # the join a filter, which would make its two sides differ.
    before_all = dt.date(1000, 1, 1) if isinstance(rows.schema[BUCKET].dataType, T.DateType) else -2**40
    rows = rows.withColumn(BUCKET, F.coalesce(F.col(BUCKET), F.lit(before_all)))
    # materialise the inputs of every expression so the summary can read them
    inputs: dict[str, Column] = {}
    for n, c in lags.items():
        inputs[f"_lag_in_{n}"] = c
    for n, c in leads.items():
        inputs[f"_lead_in_{n}"] = c
    for n, m in last_matching.items():
        inputs[f"_lm_in_{n}"] = F.when(m.condition, F.struct(m.value.alias("v")))
        inputs[f"_lm_ok_{n}"] = m.condition
    for n, m in next_matching.items():
        inputs[f"_nm_in_{n}"] = F.when(m.condition, F.struct(m.value.alias("v")))
        inputs[f"_nm_ok_{n}"] = m.condition
    for n, c in running_counts.items():
        inputs[f"_rc_in_{n}"] = F.when(c, 1).otherwise(0)
    for n, c in any_later.items():
        inputs[f"_al_in_{n}"] = c
    for n, c in prior_max.items():
        inputs[f"_pm_in_{n}"] = c
    rows = rows.withColumns(inputs) if inputs else rows

    local = Window.partitionBy(*KEY, BUCKET).orderBy(*_order_cols(order))
    local_desc = Window.partitionBy(*KEY, BUCKET).orderBy(*_order_cols(order, descending=True))
    local_range = Window.partitionBy(*KEY, BUCKET).orderBy(F.col(order[0]))
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    after_desc = local_desc.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*KEY, BUCKET)
    loc = {"_bk_first": F.row_number().over(local) == 1, "_bk_last": F.lead(F.lit(1)).over(local).isNull()}
    for n in lags:
        loc[f"_lag_loc_{n}"] = F.lag(f"_lag_in_{n}").over(local)
    for n in leads:
        loc[f"_lead_loc_{n}"] = F.lead(f"_lead_in_{n}").over(local)
    for n, m in last_matching.items():
        loc[f"_lm_loc_{n}"] = F.last(f"_lm_in_{n}", ignorenulls=True).over(upto if m.include_current else before)
        loc[f"_lm_has_{n}"] = F.max(F.col(f"_lm_ok_{n}").cast("int")).over(upto if m.include_current else before)
    for n in next_matching:
        loc[f"_nm_loc_{n}"] = F.last(f"_nm_in_{n}", ignorenulls=True).over(after_desc)
        loc[f"_nm_has_{n}"] = F.max(F.col(f"_nm_ok_{n}").cast("int")).over(after_desc)
    for n in running_counts:
        loc[f"_rc_loc_{n}"] = F.sum(f"_rc_in_{n}").over(local_range)
    if any_later:
        loc["_bk_pos"] = F.row_number().over(local)
    for n in prior_max:
        loc[f"_pm_loc_{n}"] = F.max(f"_pm_in_{n}").over(before)
        loc[f"_pm_all_{n}"] = F.max(f"_pm_in_{n}").over(whole)
    for n, m in last_matching.items():
        if not m.include_current:
            loc[f"_lm_all_{n}"] = F.last(f"_lm_in_{n}", ignorenulls=True).over(upto)
            loc[f"_lm_allhas_{n}"] = F.max(F.col(f"_lm_ok_{n}").cast("int")).over(upto)
    rows = rows.withColumns(loc)
    if any_later:
        rows = rows.withColumns({f"_al_lastpos_{n}": F.max(F.when(F.col(f"_al_in_{n}"), F.col("_bk_pos"))).over(whole)
                                 for n in any_later})

    # One summary row per (key, bucket), read off the bucket's first and last
    # rows.  The rows are already partitioned by (key, bucket), so this needs no
    # shuffle, and every aggregate is a plain max over primitive columns.
    # ``_bk_read`` reads every other column, so the summary and the rows need the
    # same shuffle and Spark computes it once, if the caller passes no columns
    # that are not used later.
    others = [c for c in base if c not in keys]
    first, last = F.col("_bk_first"), F.col("_bk_last")
    pick = lambda flag, c: F.max(F.when(flag, c))
    aggs = [F.count(F.lit(1)).alias("_bk_rows")]
    for n in lags:
        aggs.append(pick(last, F.col(f"_lag_in_{n}")).alias(f"_tail_{n}"))
    for n in leads:
        aggs.append(pick(first, F.col(f"_lead_in_{n}")).alias(f"_head_{n}"))
    for n, m in last_matching.items():
        val = f"_lm_loc_{n}" if m.include_current else f"_lm_all_{n}"
        has = f"_lm_has_{n}" if m.include_current else f"_lm_allhas_{n}"
        aggs.append(pick(last, F.col(val).getField("v")).alias(f"_lm_b_{n}"))
        aggs.append(pick(last, F.col(has)).alias(f"_lm_bh_{n}"))
    for n in next_matching:
        own = F.col(f"_nm_ok_{n}")
        aggs.append(pick(first, F.when(own, F.col(f"_nm_in_{n}")).otherwise(F.col(f"_nm_loc_{n}")).getField("v"))
                    .alias(f"_nm_b_{n}"))
        aggs.append(pick(first, F.greatest(own.cast("int"), F.coalesce(F.col(f"_nm_has_{n}"), F.lit(0))))
                    .alias(f"_nm_bh_{n}"))
    for n in running_counts:
        aggs.append(pick(last, F.col(f"_rc_loc_{n}")).alias(f"_rc_b_{n}"))
    for n in any_later:
        aggs.append(F.max(F.col(f"_al_lastpos_{n}").isNotNull().cast("int")).alias(f"_al_b_{n}"))
    for n in prior_max:
        aggs.append(pick(last, F.col(f"_pm_all_{n}")).alias(f"_pm_b_{n}"))
    summary = (rows.where(first | last).groupBy(*KEY, BUCKET)
               .agg(*aggs, F.max(F.xxhash64(*others)).alias("_bk_read")).where(F.col("_bk_read").isNotNull()))

    per_key = Window.partitionBy(*KEY).orderBy(BUCKET)
    earlier = per_key.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*KEY).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = {}
    for n in lags:
        carry[f"_prev_tail_{n}"] = F.lag(f"_tail_{n}").over(per_key)
    for n in leads:
        carry[f"_next_head_{n}"] = F.lead(f"_head_{n}").over(per_key)
    for n in last_matching:
        # the latest earlier bucket that has a match decides, even when its value is NULL
        carry[f"_lm_c_{n}"] = F.max_by(F.col(f"_lm_b_{n}"), F.when(F.col(f"_lm_bh_{n}") == 1, F.col(BUCKET))).over(earlier)
    for n in next_matching:
        carry[f"_nm_c_{n}"] = F.min_by(F.col(f"_nm_b_{n}"), F.when(F.col(f"_nm_bh_{n}") == 1, F.col(BUCKET))).over(later)
    for n in running_counts:
        carry[f"_rc_c_{n}"] = F.coalesce(F.sum(f"_rc_b_{n}").over(earlier), F.lit(0))
    for n in any_later:
        carry[f"_al_c_{n}"] = F.coalesce(F.max(f"_al_b_{n}").over(later), F.lit(0)) == 1
    for n in prior_max:
        carry[f"_pm_c_{n}"] = F.max(f"_pm_b_{n}").over(earlier)
    carried = summary.select(*KEY, BUCKET, *[v.alias(k) for k, v in carry.items()]) if carry else None

    out = rows.join(carried, [*KEY, BUCKET], "inner") if carried is not None else rows
    final = {}
    for n in lags:
        final[n] = F.when(F.col("_bk_first"), F.col(f"_prev_tail_{n}")).otherwise(F.col(f"_lag_loc_{n}"))
    for n in leads:
        final[n] = F.when(F.col("_bk_last"), F.col(f"_next_head_{n}")).otherwise(F.col(f"_lead_loc_{n}"))
    for n in last_matching:
        final[n] = F.when(F.col(f"_lm_has_{n}") == 1, F.col(f"_lm_loc_{n}").getField("v")).otherwise(F.col(f"_lm_c_{n}"))
    for n in next_matching:
        final[n] = F.when(F.col(f"_nm_has_{n}") == 1, F.col(f"_nm_loc_{n}").getField("v")).otherwise(F.col(f"_nm_c_{n}"))
    for n in running_counts:
        final[n] = (F.col(f"_rc_c_{n}") + F.col(f"_rc_loc_{n}")).cast("long")
    for n in any_later:
        final[n] = (F.coalesce(F.col(f"_al_lastpos_{n}") > F.col("_bk_pos"), F.lit(False))
                    | F.col(f"_al_c_{n}"))
    for n in prior_max:
        final[n] = F.greatest(F.col(f"_pm_loc_{n}"), F.col(f"_pm_c_{n}"))
    # keys come back from their pairs, so the shuffle carries them once
    key_of = {k: F.when(~F.col(f"_bk_n{i}"), F.col(f"_bk_v{i}")).alias(k) for i, k in enumerate(keys)}
    return out.withColumns(final).select(*[key_of.get(c, F.col(c)) for c in base], *final.keys())
