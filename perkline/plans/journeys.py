"""Card-journey reports: daily flow and stock of card adds per journey, and
the running count of users holding a card.

The JOIN journey is adds with auth type JOIN or REGISTER, the LINK journey
adds with AUTH or ADD AUTH.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.operators.bucketed import bucketed_window, time_bucket
from perkline.operators.events import lookup, unify_events
from perkline.operators.intervals import bounded_calendar, daily_stock
from perkline.operators.lifecycle import running_balance
from perkline.operators.sequences import last_per_period
from perkline.plans.timelines import CARD_PLAN, journey_of, with_brands

KEYS = ["date", "brand", "loyalty_plan_name", "loyalty_plan_company"]
FLOW_TYPES = {"request_pending": "REQUEST", "failed": "FAILED", "successful": "SUCCESS", "delete": "DELETE"}
STOCK_TYPES = {"success_state": "SUCCESS", "failed_state": "FAILED", "pending_state": "REQUEST",
               "removed_state": "REMOVED"}
FAR_END = dt.date(9999, 1, 1)


def card_journey_daily(card_adds: DataFrame, card_removals: DataFrame, cards: DataFrame,
                       brands: DataFrame) -> DataFrame:
    """Daily request, failure, success and delete counts per journey, brand and plan.

    A removal counts once per journey add row of the same card and user, in
    that add's journey: after a request and a success it counts twice.  The
    adds are first counted per (card, user, journey), so a removal carries
    that count as a weight instead of being joined to every add row.  Rows of
    users without a brand, or of cards without a plan name, are dropped.
    """
    adds = (card_adds.select(F.to_date("event_date_time").alias("date"), "loyalty_card_id", "user_id",
                             "event_type", journey_of().alias("journey"))
                     .where(F.col("journey").isNotNull()))
    per_card = adds.groupBy("loyalty_card_id", "user_id", "journey").agg(F.count(F.lit(1)).alias("weight"))
    deletes = (card_removals.select(F.to_date("event_date_time").alias("date"), "loyalty_card_id", "user_id")
                            .join(per_card, ["loyalty_card_id", "user_id"], "inner")
                            .withColumn("event_type", F.lit("DELETE")))
    rows = unify_events([adds.withColumn("weight", F.lit(1).cast("long")), deletes])
    rows = rows.join(brands, "user_id", "inner")
    rows = lookup(rows, cards, "loyalty_card_id", CARD_PLAN, how="inner").where(
        F.col("loyalty_plan_name").isNotNull())
    measures = {}
    for journey in ("JOIN", "LINK"):
        for name, kind in FLOW_TYPES.items():
            hit = (F.col("journey") == journey) & (F.col("event_type") == kind)
            measures[f"{journey.lower()}_{name}"] = F.coalesce(F.sum(F.when(hit, F.col("weight"))), F.lit(0)).cast("long")
    out = rows.groupBy(*KEYS).agg(*[v.alias(k) for k, v in measures.items()])
    return out.where(F.greatest(*[F.col(c) for c in measures]) > 0)


def journey_states(events: DataFrame, cards: DataFrame, brands: DataFrame) -> DataFrame:
    """The current journey state of each (journey, plan, user), as an interval.

    Per (journey, plan name, user), ordered by time, event id and brand: the
    next row's time is the state's end; then rows repeating the previous
    row's type are dropped, as is a REMOVED straight after FAILED or with no
    predecessor; only the rows at the latest remaining time are kept.  A
    state covers its event date up to, excluding, the day before its end.
    Cards without a plan have no state.
    """
    rows = with_brands(events.drop("channel"), brands)
    rows = (lookup(rows, cards, "loyalty_card_id", CARD_PLAN).drop("loyalty_card_id")
            .where(F.col("loyalty_plan_name").isNotNull()))
    keys, order = ["journey", "loyalty_plan_name", "user_id"], ["event_date_time", "event_id", "brand"]
    rows = bucketed_window(rows, keys, order, time_bucket("event_date_time"),
                           leads={"_next_time": F.col("event_date_time")},
                           lags={"_prev_type": F.col("event_type")})
    kept = rows.where(F.coalesce(F.col("_prev_type"), F.lit("")) != F.col("event_type"))
    kept = kept.where((F.col("event_type") != "REMOVED") | (F.col("_prev_type") != "FAILED"))
    latest = last_per_period(kept, keys, "event_date_time")
    return latest.select(
        "journey", "event_type", "brand", "loyalty_plan_name", "loyalty_plan_company", "user_id",
        F.to_date("event_date_time").alias("valid_from"),
        F.date_sub(F.to_date("_next_time"), 1).alias("valid_to"))


def card_journey_snapshot(events: DataFrame, cards: DataFrame, brands: DataFrame, calendar: DataFrame,
                          as_of: dt.date) -> DataFrame:
    """Daily stock of cards in each journey state per brand and plan.

    Groups with a NULL brand or plan, or with every count zero, are dropped.
    """
    states = journey_states(events, cards, brands).where(F.col("brand").isNotNull())
    measures = {}
    for journey in ("JOIN", "LINK"):
        for name, kind in STOCK_TYPES.items():
            measures[f"{journey.lower()}_{name}"] = (F.col("journey") == journey) & (F.col("event_type") == kind)
    days = bounded_calendar(calendar, as_of)
    return daily_stock(states, days, KEYS[1:], measures, as_of, keep_uncounted=False)


def card_journey_combined(flow: DataFrame, stock: DataFrame) -> DataFrame:
    """Flow and stock side by side per day, brand and plan, zero-filled.

    Base keys are the distinct four-column keys of both; each is matched to
    flow and stock rows by date, brand and plan name only, so two companies
    sharing a plan name multiply rows.
    """
    base = flow.select(*KEYS).unionByName(stock.select(*KEYS)).distinct()
    on = ["date", "brand", "loyalty_plan_name"]
    f = flow.drop("loyalty_plan_company").select(*[F.col(c).alias(f"f_{c}") for c in flow.columns
                                                    if c != "loyalty_plan_company"])
    s = stock.drop("loyalty_plan_company").select(*[F.col(c).alias(f"s_{c}") for c in stock.columns
                                                     if c != "loyalty_plan_company"])
    j = (base.join(f, [F.col(k) == F.col(f"f_{k}") for k in on], "left")
             .join(s, [F.col(k) == F.col(f"s_{k}") for k in on], "left"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    flow_cols, stock_cols = [], []
    for journey, plural in (("link", "links"), ("join", "joins")):
        flow_cols += [z(f"f_{journey}_request_pending").alias(f"requested_{plural}"),
                      z(f"f_{journey}_failed").alias(f"failed_{plural}"),
                      z(f"f_{journey}_successful").alias(f"successful_{plural}"),
                      z(f"f_{journey}_delete").alias(f"deleted_{plural}")]
        stock_cols += [z(f"s_{journey}_success_state").alias(f"{journey}_success_state"),
                       z(f"s_{journey}_failed_state").alias(f"{journey}_failed_state"),
                       z(f"s_{journey}_pending_state").alias(f"{journey}_pending_state"),
                       z(f"s_{journey}_removed_state").alias(f"{journey}_deleted_state")]
    return j.select(*KEYS, *flow_cols, *stock_cols)


def card_holder_spans(user_events: DataFrame, card_adds: DataFrame, card_removals: DataFrame) -> DataFrame:
    """Per user: the first day they held a card and the day they stopped.

    The span rules pair every creation with every deletion of the user and
    every successful add with every removal of that card, user and channel.
    Only the earliest start and latest end per user matter, and for
    independent choices max(min(x, y)) = min(max x, max y), so each side
    reduces to an aggregate and no pairs are formed:
      start = earliest successful add dated on or after the first creation;
      end   = least(latest removal over those adds, latest deletion),
    where a missing removal or deletion counts as 9999-01-01.
    """
    far = F.lit(FAR_END)
    users = (user_events.where(F.col("event_type").isin("CREATED", "DELETED"))
             .groupBy("user_id")
             .agg(F.min(F.when(F.col("event_type") == "CREATED", F.to_date("event_date_time"))).alias("_created"),
                  F.max(F.when(F.col("event_type") == "DELETED", F.to_date("event_date_time"))).alias("_deleted"))
             .where(F.col("_created").isNotNull()))
    keys = ["loyalty_card_id", "user_id", "channel"]
    removed = card_removals.groupBy(*keys).agg(F.max(F.to_date("event_date_time")).alias("_removed"))
    adds = (card_adds.where(F.col("event_type") == "SUCCESS")
            .select(*keys, F.to_date("event_date_time").alias("_start"))
            .join(removed, keys, "left")
            .select("user_id", "_start", F.coalesce(F.col("_removed"), far).alias("_end")))
    spans = adds.join(users, "user_id", "inner").where(F.col("_start") >= F.col("_created"))
    return (spans.groupBy("user_id")
                 .agg(F.min("_start").alias("start_date"), F.max("_end").alias("_end"),
                      F.max(F.coalesce(F.col("_deleted"), far)).alias("_del"))
                 .select("user_id", "start_date", F.least(F.col("_end"), F.col("_del")).alias("end_date")))


def card_holders_running(user_events: DataFrame, card_adds: DataFrame, card_removals: DataFrame,
                         brands: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily users gaining and losing card-holder status per brand, with a running total.

    Days run from the earliest start to the latest end before 9999-01-01,
    with no report-date limit; without such an end there are no rows.  Each
    day has one row per brand with a start or end that day, else one
    NULL-brand row of zeros.  Users without a brand count 0.
    """
    spans = with_brands(card_holder_spans(user_events, card_adds, card_removals), brands)
    far = F.lit(FAR_END)
    # one pass: each (user, brand) span emits its start day and, if finite, its end day
    marks = spans.select("brand", F.explode(F.array(
        F.struct(F.col("start_date").alias("date"), F.lit(1).alias("_c"), F.lit(0).alias("_d")),
        F.when(F.col("end_date") != far,
               F.struct(F.col("end_date").alias("date"), F.lit(0).alias("_c"), F.lit(1).alias("_d"))))).alias("m"))
    per_day = (marks.where(F.col("m").isNotNull()).select("brand", "m.*")
                    .groupBy("date", "brand").agg(F.sum("_c").alias("_c"), F.sum("_d").alias("_d")))
    # per (date, brand) a start count and an end count; a brand with only ends on a day has _c = 0
    bounds = per_day.agg(F.min(F.when(F.col("_c") > 0, F.col("date"))).alias("_lo"),
                         F.max(F.when(F.col("_d") > 0, F.col("date"))).alias("_hi"))
    days = (calendar.select("date")
            .join(F.broadcast(bounds), (F.col("date") >= F.col("_lo")) & (F.col("date") <= F.col("_hi")))
            .select("date"))
    rows = days.join(per_day, "date", "left")
    # counts of users without a brand never match a brand, so they show as 0
    rows = rows.withColumns({"_c": F.when(F.col("brand").isNotNull(), F.col("_c")),
                             "_d": F.when(F.col("brand").isNotNull(), F.col("_d"))})
    created = F.coalesce(F.col("_c"), F.lit(0)).cast("long")
    deleted = F.coalesce(F.col("_d"), F.lit(0)).cast("long")
    out = rows.select("date", "brand", created.alias("lc_users_created"), deleted.alias("lc_users_deleted"))
    return running_balance(out, ["brand"], "date", "lc_users_created", "lc_users_deleted",
                           "daily_change_in_lc_users", "total_lc_users_count")
