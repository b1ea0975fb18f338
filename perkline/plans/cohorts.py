"""Monthly sign-up cohorts and what becomes of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.time import month_start
from perkline.operators.events import deal_out


def sign_ups(user_events: DataFrame, as_of: dt.date) -> DataFrame:
    """Each user's first sign-up by ``as_of`` (ties: lowest event id), with its time, month and channel."""
    created = user_events.where((F.col("event_type") == "CREATED") & (F.to_date("event_date_time") <= F.lit(as_of)))
    first = created.groupBy("user_id").agg(F.min(F.struct("event_date_time", "event_id", "channel")).alias("first"))
    return first.select("user_id", F.col("first.event_date_time").alias("signed_up"),
                        month_start("first.event_date_time").alias("cohort_month"), F.col("first.channel").alias("channel"))


def cohort_retention(user_events: DataFrame, transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """How many users of each sign-up month and channel buy in each month from then on, through that of ``as_of``.

    Months without buyers are listed with 0.  Refunds count as purchases; a NULL channel is a cohort of its own.
    """
    users = sign_ups(user_events, as_of)
    bought = (transactions.where(F.to_date("event_date_time") <= F.lit(as_of))
              .select("user_id", month_start("event_date_time").alias("month")).distinct())
    since = F.months_between("month", "cohort_month").cast("long")
    active = (users.join(bought, "user_id").where("month >= cohort_month")
              .groupBy("cohort_month", "channel", since.alias("months_since")).agg(F.count("*").alias("active_users")))
    last = F.months_between(F.trunc(F.lit(as_of), "month"), "cohort_month").cast("long")
    months = (users.groupBy("cohort_month", "channel").agg(F.count("*").alias("cohort_users"))
              .select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("months_since")))
    a, m = active.alias("a"), months.alias("m")
    same = ((F.col("a.cohort_month") == F.col("m.cohort_month")) & F.col("a.channel").eqNullSafe(F.col("m.channel"))
            & (F.col("a.months_since") == F.col("m.months_since")))
    buyers = F.coalesce("a.active_users", F.lit(0))
    return m.join(a, same, "left").select("m.cohort_month", "m.channel", "m.months_since", "m.cohort_users",
                                          buyers.alias("active_users"), (buyers / F.col("m.cohort_users")).alias("retention_rate"))


#: The steps from a sign-up to a first reward, in order.
FUNNEL_STEPS = ("SIGN_UP", "CARD", "PURCHASE", "REWARD")


def activation_funnel(user_events: DataFrame, card_adds: DataFrame, transactions: DataFrame, vouchers: DataFrame,
                      as_of: dt.date) -> DataFrame:
    """How many users of each sign-up month and channel get as far as a card, a purchase and a redeemed voucher.

    Each step is the first event at or after the step before it, so nobody reaches a step without the earlier ones.  A
    voucher counts if it belongs to any card that the user ever added with success.  ``median_days`` is the exact median
    of the calendar days since sign-up.  Steps that nobody reached are listed with 0 users.
    """
    until = F.to_date("at") <= F.lit(as_of)
    added = card_adds.where("event_type = 'SUCCESS'").select("user_id", "loyalty_card_id", F.col("event_date_time").alias("at")).where(until)
    bought = transactions.select("user_id", F.col("event_date_time").alias("at")).where(until)
    redeemed = vouchers.select("loyalty_card_id", F.col("date_redeemed").alias("at")).where(until).distinct()
    rewarded = added.select("user_id", "loyalty_card_id").distinct().join(redeemed, "loyalty_card_id").select("user_id", "at")

    users = sign_ups(deal_out(user_events, "user_id"), as_of).withColumnRenamed("signed_up", "SIGN_UP")
    for before, step, events in zip(FUNNEL_STEPS, FUNNEL_STEPS[1:], (added, bought, rewarded)):
        later = events.select(F.col("user_id").alias("by"), "at")
        users = (users.join(later, (F.col("user_id") == F.col("by")) & (F.col("at") >= F.col(before)), "left")
                 .groupBy(*users.columns).agg(F.min("at").alias(step)))

    steps = F.array(*[F.struct(F.lit(i).cast("long").alias("step"), F.lit(name).alias("step_name"),
                               F.datediff(F.to_date(name), F.to_date("SIGN_UP")).alias("days"))
                      for i, name in enumerate(FUNNEL_STEPS, 1)])
    counts = (users.select("cohort_month", "channel", F.explode(steps).alias("s")).select("cohort_month", "channel", "s.*")
              .groupBy("cohort_month", "channel", "step", "step_name")
              .agg(F.count("days").alias("users"), F.count("*").alias("started"), F.percentile("days", F.lit(0.5)).alias("median_days")))
    return counts.select("cohort_month", "channel", "step", "step_name", "users", (F.col("users") / F.col("started")).alias("share"),
                         "median_days")


ACTIVATION_FUNNEL_SQL = """
WITH typed AS (SELECT * FROM user_events WHERE event_type IS NOT NULL),
users AS (SELECT user_id, event_date_time AS t1, channel FROM typed
          WHERE event_type = 'CREATED' AND event_date_time::DATE <= DATE '2024-12-15'
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_date_time, event_id) = 1),
added AS (SELECT user_id, loyalty_card_id, event_date_time AS added_at FROM card_adds
          WHERE event_type = 'SUCCESS' AND event_date_time::DATE <= DATE '2024-12-15'),
carded AS (SELECT *, (SELECT min(added_at) FROM added a WHERE a.user_id = u.user_id AND a.added_at >= u.t1) AS t2 FROM users u),
buying AS (SELECT *, (SELECT min(event_date_time) FROM transactions t WHERE t.user_id = c.user_id AND t.event_date_time >= c.t2
                      AND event_date_time::DATE <= DATE '2024-12-15') AS t3 FROM carded c),
reached AS (SELECT *, (SELECT min(date_redeemed) FROM added a JOIN vouchers v USING (loyalty_card_id)
                       WHERE a.user_id = b.user_id AND date_redeemed >= b.t3 AND date_redeemed::DATE <= DATE '2024-12-15') AS t4
            FROM buying b),
steps AS (SELECT date_trunc('month', t1)::DATE AS cohort_month, channel, unnest([1, 2, 3, 4]) AS step,
                 unnest(['SIGN_UP', 'CARD', 'PURCHASE', 'REWARD']) AS step_name,
                 unnest([0, t2::DATE - t1::DATE, t3::DATE - t1::DATE, t4::DATE - t1::DATE]) AS days FROM reached)
SELECT cohort_month, channel, step, step_name, count(days) AS users, count(days) / count(*) AS share, median(days) AS median_days
FROM steps GROUP BY ALL
"""

COHORT_RETENTION_SQL = """
WITH typed AS (SELECT * FROM user_events WHERE event_type IS NOT NULL),
users AS (SELECT user_id, date_trunc('month', event_date_time)::DATE AS cohort_month, channel FROM typed
          WHERE event_type = 'CREATED' AND event_date_time::DATE <= DATE '2024-12-15'
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_date_time, event_id) = 1),
cohorts AS (SELECT cohort_month, channel, count(*) AS cohort_users FROM users GROUP BY ALL),
months AS (SELECT *, unnest(range(date_diff('month', cohort_month, DATE '2024-12-01') + 1)) AS months_since FROM cohorts),
bought AS (SELECT DISTINCT user_id, date_trunc('month', event_date_time)::DATE AS month FROM transactions
           WHERE event_date_time::DATE <= DATE '2024-12-15' AND user_id IN (SELECT user_id FROM typed)),
active AS (SELECT cohort_month, channel, date_diff('month', cohort_month, month) AS months_since, count(*) AS n
           FROM users JOIN bought USING (user_id) GROUP BY ALL)
SELECT m.cohort_month, m.channel, m.months_since, m.cohort_users, coalesce(a.n, 0) AS active_users,
       coalesce(a.n, 0) / m.cohort_users AS retention_rate
FROM months m LEFT JOIN active a ON a.cohort_month = m.cohort_month AND a.channel IS NOT DISTINCT FROM m.channel
                                AND a.months_since = m.months_since
"""
