"""Finance reports: revenue-share figures and monthly spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.time import month_start, month_start_ts
from perkline.operators.events import restrict_to_known
from perkline.plans.timelines import JOIN_AUTH_TYPES


def partner_registered_users(user_events: DataFrame, channel: str) -> DataFrame:
    """Users with a CREATED user event in the partner channel."""
    return user_events.where((F.col("event_type") == "CREATED") & (F.col("channel") == channel)).select("user_id")


def _partner_transactions(transactions: DataFrame, user_events: DataFrame, channel: str) -> DataFrame:
    txns = restrict_to_known(transactions, partner_registered_users(user_events, channel), ["user_id"])
    return txns.select(month_start("event_date_time").alias("date"),
                       F.col("provider_slug").alias("merchant"),
                       F.lit(channel).alias("channel"), "loyalty_id")


def revenue_active_members(transactions: DataFrame, user_events: DataFrame, channel: str) -> DataFrame:
    """Monthly distinct transacting membership numbers per merchant, for users
    registered through the partner.  It counts membership numbers, not users."""
    return (_partner_transactions(transactions, user_events, channel)
            .groupBy("date", "merchant", "channel")
            .agg(F.count_distinct("loyalty_id").alias("active_user")))


def approx_monthly_active_members(transactions: DataFrame, user_events: DataFrame, channel: str,
                                  relative_error: float = 0.01) -> DataFrame:
    """``revenue_active_members`` with a HyperLogLog++ distinct count.

    One fixed-size sketch per group replaces the exact distinct set, so the
    shuffle no longer carries one row per membership number and month.
    """
    return (_partner_transactions(transactions, user_events, channel)
            .groupBy("date", "merchant", "channel")
            .agg(F.approx_count_distinct("loyalty_id", relative_error).cast("long").alias("active_user")))


def revenue_new_cards(card_adds: DataFrame, channel: str) -> DataFrame:
    """Monthly distinct cards joined through the partner per plan name (the add's own)."""
    joined = card_adds.where((F.col("channel") == channel) & F.col("auth_type").isin(*JOIN_AUTH_TYPES)
                             & (F.col("event_type") == "SUCCESS"))
    return (joined.select(month_start_ts("event_date_time").alias("report_month"),
                          F.lit(channel).alias("channel"), "loyalty_plan_name", "loyalty_card_id")
            .groupBy("report_month", "channel", "loyalty_plan_name")
            .agg(F.count_distinct("loyalty_card_id").alias("joined_cards")))


def monthly_spend_by_plan(transactions: DataFrame) -> DataFrame:
    """Monthly spend, purchases and distinct buyers per plan name and currency.

    Refunds (negative spend) are included; amounts are summed exactly in
    decimal and no currency is converted.
    """
    return (transactions
            .groupBy(month_start("event_date_time").alias("month"), "loyalty_plan_name", "spend_currency")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum("spend_amount").cast("decimal(28,2)").alias("total_spend"),
                 F.count_distinct("user_id").alias("buyers")))


def revenue_restatements(transactions: DataFrame, card_adds: DataFrame, user_events: DataFrame, channel: str) -> DataFrame:
    """How far each month's revenue-share figures moved after the month closed, because rows arrived late.

    Takes all rows of the card adds and transactions, not only those of known users: when a user became known decides too.
    ``final_value`` is the figure of ``revenue_active_members`` or ``revenue_new_cards``; ``first_value`` counts only what
    had arrived, the user's own events included, before the next month began.  A row arrives when it was inserted or, if
    that is not known, when it happened.  Both figures come from one pass, as each row carries the time from which it counted.
    """
    arrival = F.coalesce("inserted_date_time", "event_date_time")
    registered = (F.col("event_type") == "CREATED") & (F.col("channel") == channel)
    users = (user_events.where(F.col("event_type").isNotNull()).groupBy("user_id")
             .agg(F.min(arrival).alias("known_from"), F.min(F.when(registered, arrival)).alias("partner_from")))
    joined = ((F.col("channel") == channel) & F.col("auth_type").isin(*JOIN_AUTH_TYPES) & (F.col("event_type") == "SUCCESS"))

    def counted(rows: DataFrame, report: str, name: str, member: str, since: str) -> DataFrame:
        rows = rows.select("user_id", month_start("event_date_time").alias("month"), F.col(name).alias("name"),
                           F.col(member).alias("member"), arrival.alias("arrived"))
        rows = rows.join(users.where(F.col(since).isNotNull()).select("user_id", since), "user_id")
        early = F.greatest("arrived", since) < F.add_months("month", 1).cast("timestamp_ntz")
        members = rows.groupBy("month", "name", "member").agg(F.max(F.coalesce(early, F.lit(False))).alias("early"))
        return members.groupBy(F.lit(report).alias("report"), "month", "name").agg(
            F.count(F.when(F.col("early"), F.col("member"))).alias("first_value"), F.count("member").alias("final_value"))

    both = counted(transactions, "revenue_active_members", "provider_slug", "loyalty_id", "partner_from").unionByName(
        counted(card_adds.where(joined), "revenue_new_cards", "loyalty_plan_name", "loyalty_card_id", "known_from"))
    return both.withColumn("change", F.col("final_value") - F.col("first_value"))


_KNOWN = """
WITH ue AS (SELECT * FROM user_events WHERE event_type IS NOT NULL),
known AS (SELECT DISTINCT user_id FROM ue),
txn AS (SELECT * FROM transactions WHERE user_id IN (SELECT user_id FROM known)),
adds AS (SELECT * FROM card_adds WHERE user_id IN (SELECT user_id FROM known))
"""

REVENUE_ACTIVE_MEMBERS_SQL = _KNOWN + """
SELECT CAST(date_trunc('month', event_date_time) AS DATE) AS date, provider_slug AS merchant,
       'MERIDIAN' AS channel, CAST(COUNT(DISTINCT loyalty_id) AS BIGINT) AS active_user
FROM txn
WHERE user_id IN (SELECT user_id FROM ue WHERE event_type = 'CREATED' AND channel = 'MERIDIAN')
GROUP BY 1, 2, 3
"""

REVENUE_NEW_CARDS_SQL = _KNOWN + """
SELECT CAST(date_trunc('month', event_date_time) AS TIMESTAMP) AS report_month, 'MERIDIAN' AS channel,
       loyalty_plan_name, CAST(COUNT(DISTINCT loyalty_card_id) AS BIGINT) AS joined_cards
FROM adds
WHERE channel = 'MERIDIAN' AND auth_type IN ('JOIN', 'REGISTER') AND event_type = 'SUCCESS'
GROUP BY 1, 2, 3
"""

MONTHLY_SPEND_BY_PLAN_SQL = _KNOWN + """
SELECT CAST(date_trunc('month', event_date_time) AS DATE) AS month, loyalty_plan_name, spend_currency,
       CAST(COUNT(*) AS BIGINT) AS purchases, CAST(SUM(spend_amount) AS DECIMAL(28,2)) AS total_spend,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS buyers
FROM txn
GROUP BY 1, 2, 3
"""

REVENUE_RESTATEMENTS_SQL = """
WITH ue AS (SELECT *, coalesce(inserted_date_time, event_date_time) AS arrived FROM user_events WHERE event_type IS NOT NULL),
facts AS (
    SELECT 'revenue_active_members' AS report, date_trunc('month', event_date_time)::DATE AS month, provider_slug AS name,
           loyalty_id AS member, user_id, coalesce(inserted_date_time, event_date_time) AS arrived FROM transactions
    UNION ALL
    SELECT 'revenue_new_cards', date_trunc('month', event_date_time)::DATE, loyalty_plan_name, loyalty_card_id::VARCHAR, user_id,
           coalesce(inserted_date_time, event_date_time) FROM card_adds
    WHERE channel = 'MERIDIAN' AND auth_type IN ('JOIN', 'REGISTER') AND event_type = 'SUCCESS'),
valid AS (SELECT f.*, u.arrived AS known FROM facts f JOIN ue u USING (user_id)
          WHERE report = 'revenue_new_cards' OR (u.event_type = 'CREATED' AND u.channel = 'MERIDIAN')),
final AS (SELECT report, month, name, count(DISTINCT member) AS n FROM valid GROUP BY ALL),
first AS (SELECT report, month, name, count(DISTINCT member) AS n FROM valid
          WHERE arrived < month + INTERVAL 1 MONTH AND known < month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT l.report, l.month, l.name, coalesce(f.n, 0) AS first_value, l.n AS final_value, l.n - coalesce(f.n, 0) AS change
FROM final l LEFT JOIN first f ON f.report = l.report AND f.month = l.month AND f.name IS NOT DISTINCT FROM l.name
"""
