"""User and card activity reports built straight from the staged facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.time import days_between
from perkline.operators.events import lookup, unify_events
from perkline.plans.timelines import with_brands


def transactions_enriched(transactions: DataFrame, cards: DataFrame, brands: DataFrame) -> DataFrame:
    """Each transaction with its date, plan company and the user's brand.

    The date is that of ``event_date_time``, not the merchant's own
    ``transaction_date``.  A user with two brands repeats the transaction and
    its spend once per brand; a user without one gets a NULL brand.
    """
    rows = transactions.select(F.to_date("event_date_time").alias("date"), "loyalty_card_id", "user_id",
                               "loyalty_plan_name", "spend_amount")
    rows = lookup(rows, cards, "loyalty_card_id", {"loyalty_plan_company": "loyalty_plan_company"})
    return with_brands(rows, brands).select("date", "loyalty_card_id", "user_id", "loyalty_plan_name",
                                            "spend_amount", "loyalty_plan_company", "brand")


def user_registrations_daily(user_events: DataFrame) -> DataFrame:
    """Daily CREATED and DELETED counts per the event's own brand.

    Rows without a date or brand are left out; an empty brand is a group of
    its own, and a day of only refreshes gives a row of zeros.
    """
    return (user_events
            .select(F.to_date("event_date_time").alias("date"), "brand", "event_type")
            .where(F.col("date").isNotNull() & F.col("brand").isNotNull())
            .groupBy("date", "brand")
            .agg(F.count_if(F.col("event_type") == "CREATED").alias("daily_registrations"),
                 F.count_if(F.col("event_type") == "DELETED").alias("daily_deregistrations")))


def user_transaction_recency(user_events: DataFrame, transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """Per user, the last purchase and last refresh on or before ``as_of`` and days since each."""
    rows = unify_events([
        user_events.where(F.col("event_type") == "REFRESH")
                   .select("user_id", "event_date_time", F.lit(False).alias("is_txn")),
        transactions.select("user_id", "event_date_time", F.lit(True).alias("is_txn")),
    ]).select("user_id", F.to_date("event_date_time").alias("day"), "is_txn")
    rows = rows.where(F.col("user_id").isNotNull() & (F.col("day") <= F.lit(as_of)))
    last = (rows.groupBy("user_id")
                .agg(F.max(F.when(F.col("is_txn"), F.col("day"))).alias("last_transaction_date"),
                     F.max(F.when(~F.col("is_txn"), F.col("day"))).alias("last_refresh_date")))
    return last.select("user_id", "last_transaction_date",
                       days_between("last_transaction_date", F.lit(as_of)).alias("days_since_transaction"),
                       "last_refresh_date",
                       days_between("last_refresh_date", F.lit(as_of)).alias("days_since_refresh"))


def card_link_outcomes(card_adds: DataFrame, card_removals: DataFrame) -> DataFrame:
    """Per card and user: add requests, failures, successes, removals and key times."""
    rows = unify_events([
        card_adds.select("loyalty_card_id", "user_id", "event_type", "event_date_time",
                         F.lit(False).alias("is_removal")),
        card_removals.select("loyalty_card_id", "user_id", F.lit(None).cast("string").alias("event_type"),
                             "event_date_time", F.lit(True).alias("is_removal")),
    ])
    t = F.col("event_date_time")
    return (rows.groupBy("loyalty_card_id", "user_id")
                .agg(F.count_if(F.col("event_type") == "REQUEST").alias("requests"),
                     F.count_if(F.col("event_type") == "FAILED").alias("failures"),
                     F.count_if(F.col("event_type") == "SUCCESS").alias("successes"),
                     F.count_if(F.col("is_removal")).alias("removals"),
                     F.min(t).alias("first_event_time"),
                     F.min(F.when(F.col("event_type") == "SUCCESS", t)).alias("first_success_time"),
                     F.max(F.when(F.col("is_removal"), t)).alias("last_removal_time")))


_STAGED = """
WITH ue AS (SELECT * FROM user_events WHERE event_type IS NOT NULL),
known AS (SELECT DISTINCT user_id FROM ue),
txn AS (SELECT * FROM transactions WHERE user_id IN (SELECT user_id FROM known)),
adds AS (SELECT * FROM card_adds WHERE user_id IN (SELECT user_id FROM known)),
rems AS (SELECT * FROM card_removals WHERE user_id IN (SELECT user_id FROM known)),
brands AS (SELECT DISTINCT user_id, brand FROM (SELECT user_id, brand FROM ue UNION ALL SELECT user_id, brand FROM adds)
           WHERE brand IS NOT NULL AND brand <> '')
"""

USER_BRANDS_SQL = _STAGED + "SELECT user_id, brand FROM brands"

TRANSACTIONS_ENRICHED_SQL = _STAGED + """
SELECT CAST(t.event_date_time AS DATE) AS date, t.loyalty_card_id, t.user_id, t.loyalty_plan_name,
       t.spend_amount, c.loyalty_plan_company, b.brand
FROM txn t LEFT JOIN loyalty_cards c ON t.loyalty_card_id = c.loyalty_card_id
LEFT JOIN brands b ON t.user_id = b.user_id
"""

USER_REGISTRATIONS_DAILY_SQL = _STAGED + """
SELECT CAST(event_date_time AS DATE) AS date, brand,
       CAST(COUNT(*) FILTER (WHERE event_type = 'CREATED') AS BIGINT) AS daily_registrations,
       CAST(COUNT(*) FILTER (WHERE event_type = 'DELETED') AS BIGINT) AS daily_deregistrations
FROM ue
WHERE event_date_time IS NOT NULL AND brand IS NOT NULL
GROUP BY 1, 2
"""

USER_TRANSACTION_RECENCY_SQL = _STAGED + """,
r AS (SELECT user_id, CAST(event_date_time AS DATE) AS d, 0 AS is_txn FROM ue WHERE event_type = 'REFRESH'
      UNION ALL SELECT user_id, CAST(event_date_time AS DATE), 1 FROM txn),
agg AS (SELECT user_id, MAX(d) FILTER (WHERE is_txn = 1) AS lt, MAX(d) FILTER (WHERE is_txn = 0) AS lr
        FROM r WHERE user_id IS NOT NULL AND d <= DATE '2024-12-15' GROUP BY user_id)
SELECT user_id, lt AS last_transaction_date, CAST(DATE '2024-12-15' - lt AS BIGINT) AS days_since_transaction,
       lr AS last_refresh_date, CAST(DATE '2024-12-15' - lr AS BIGINT) AS days_since_refresh
FROM agg
"""

CARD_LINK_OUTCOMES_SQL = _STAGED + """,
r AS (SELECT loyalty_card_id, user_id, event_type, event_date_time, FALSE AS rem FROM adds
      UNION ALL SELECT loyalty_card_id, user_id, NULL, event_date_time, TRUE FROM rems)
SELECT loyalty_card_id, user_id,
       CAST(COUNT(*) FILTER (WHERE event_type = 'REQUEST') AS BIGINT) AS requests,
       CAST(COUNT(*) FILTER (WHERE event_type = 'FAILED') AS BIGINT) AS failures,
       CAST(COUNT(*) FILTER (WHERE event_type = 'SUCCESS') AS BIGINT) AS successes,
       CAST(COUNT(*) FILTER (WHERE rem) AS BIGINT) AS removals,
       MIN(event_date_time) AS first_event_time,
       MIN(event_date_time) FILTER (WHERE event_type = 'SUCCESS') AS first_success_time,
       MAX(event_date_time) FILTER (WHERE rem) AS last_removal_time
FROM r GROUP BY 1, 2
"""
