"""Reports on whole accounts: their profile, and which of them belong together."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.operators.components import connected_groups, star_links


def member_profiles(users: DataFrame, user_events: DataFrame, card_adds: DataFrame, card_removals: DataFrame,
                    transactions: DataFrame, ownership: DataFrame, vouchers: DataFrame, at: dt.datetime, currency: str) -> DataFrame:
    """Cards held, purchases, spend, last activity and usable vouchers of every account at one moment.

    Takes the raw tables, so accounts without events are listed too, with counts of 0.  Repeated rows count once: a purchase
    by its event, a voucher by all its columns.  Spend is summed in ``currency`` only, refunds subtracted.
    """
    now = F.lit(at).cast("timestamp_ntz")

    def by_user(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("event_date_time") <= now)

    held = (ownership.where((F.col("valid_from") <= now)
                            & F.coalesce(F.col("valid_to") >= now, ~F.coalesce("removed", F.lit(False))))
            .select("user_id", "loyalty_card_id").distinct())
    usable = vouchers.where((F.col("date_issued") <= now) & F.coalesce(F.col("date_redeemed") > now, F.lit(True))
                            & F.coalesce(F.col("expiry_date") > now, F.lit(True))
                            & ~F.col("state").eqNullSafe("CANCELLED")).distinct()
    per_card = usable.groupBy("loyalty_card_id").agg(F.count("*").alias("usable"))
    cards = held.join(per_card, "loyalty_card_id", "left").groupBy("user_id").agg(
        F.count("loyalty_card_id").alias("cards_held"), F.sum("usable").alias("usable_vouchers"))

    once = by_user(transactions).groupBy("user_id", "transaction_id", "event_id").agg(
        F.max(F.when(F.col("spend_currency") == currency, F.col("spend_amount"))).alias("spend"))
    bought = once.groupBy("user_id", "transaction_id").agg(F.sum("spend").alias("spend")).groupBy("user_id").agg(
        F.count("transaction_id").alias("purchases"), F.sum("spend").cast("decimal(28,2)").alias("total_spend"))
    latest = [by_user(rows).groupBy("user_id").agg(F.max("event_date_time").alias("last_activity"))
              for rows in (user_events, card_adds, card_removals, transactions)]
    active = reduce(DataFrame.unionByName, latest).groupBy("user_id").agg(F.max("last_activity").alias("last_activity"))

    out = users.select("user_id", "date_joined", "is_tester").distinct()
    for part in (cards, bought, active):
        out = out.join(part, "user_id", "left")
    return out.select("user_id", "date_joined", "is_tester", F.coalesce("cards_held", F.lit(0)).alias("cards_held"),
                      F.coalesce("purchases", F.lit(0)).alias("purchases"),
                      F.coalesce("total_spend", F.lit(0).cast("decimal(28,2)")).alias("total_spend"), "last_activity",
                      F.coalesce("usable_vouchers", F.lit(0)).alias("usable_vouchers"))


def linked_accounts(users: DataFrame, user_events: DataFrame, card_adds: DataFrame, transactions: DataFrame,
                    ownership: DataFrame) -> DataFrame:
    """Accounts that share a card, a payment account or a partner reference, directly or through other accounts.

    Takes the raw tables.  Every account of any of them has one row; ``group_id`` is the smallest account of its group.
    References are compared exactly; NULL and the empty string link nobody.
    """
    references = user_events.select("user_id", "external_user_ref").unionByName(card_adds.select("user_id", "external_user_ref"))
    links = [star_links(ownership, "user_id", "loyalty_card_id"), star_links(transactions, "user_id", "payment_account_id"),
             star_links(references.where("external_user_ref != ''"), "user_id", "external_user_ref")]
    groups = connected_groups(reduce(DataFrame.unionByName, links))
    seen = [rows.select("user_id").where("user_id IS NOT NULL").distinct()
            for rows in (users, user_events, card_adds, transactions, ownership)]
    accounts = reduce(DataFrame.unionByName, seen).distinct()
    placed = accounts.join(groups, accounts.user_id == groups.id, "left").select(
        "user_id", F.coalesce("group_id", "user_id").alias("group_id"))
    sizes = placed.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return placed.join(sizes, "group_id").select("user_id", "group_id", "group_size")


MEMBER_PROFILES_SQL = """
WITH held AS (SELECT DISTINCT user_id, loyalty_card_id FROM card_ownership WHERE valid_from <= TIMESTAMP '2024-12-15'
              AND (valid_to >= TIMESTAMP '2024-12-15' OR (valid_to IS NULL AND removed IS NOT TRUE))),
usable AS (SELECT DISTINCT * FROM vouchers WHERE date_issued <= TIMESTAMP '2024-12-15'
           AND (date_redeemed IS NULL OR date_redeemed > TIMESTAMP '2024-12-15')
           AND (expiry_date IS NULL OR expiry_date > TIMESTAMP '2024-12-15') AND state IS DISTINCT FROM 'CANCELLED'),
bought AS (SELECT * FROM transactions WHERE event_date_time <= TIMESTAMP '2024-12-15'),
paid AS (SELECT DISTINCT user_id, event_id, spend_amount FROM bought WHERE spend_currency = 'GBP'),
activity AS (SELECT user_id, event_date_time FROM user_events UNION ALL SELECT user_id, event_date_time FROM card_adds
             UNION ALL SELECT user_id, event_date_time FROM card_removals UNION ALL SELECT user_id, event_date_time FROM transactions),
c AS (SELECT user_id, count(*) AS n FROM held GROUP BY 1),
p AS (SELECT user_id, count(DISTINCT transaction_id) AS n FROM bought GROUP BY 1),
s AS (SELECT user_id, sum(spend_amount) AS n FROM paid GROUP BY 1),
a AS (SELECT user_id, max(event_date_time) AS n FROM activity WHERE event_date_time <= TIMESTAMP '2024-12-15' GROUP BY 1),
v AS (SELECT user_id, count(*) AS n FROM held JOIN usable USING (loyalty_card_id) GROUP BY 1)
SELECT u.user_id, u.date_joined, u.is_tester, coalesce(c.n, 0) AS cards_held, coalesce(p.n, 0) AS purchases,
       coalesce(s.n, 0)::DECIMAL(28,2) AS total_spend, a.n AS last_activity, coalesce(v.n, 0) AS usable_vouchers
FROM (SELECT DISTINCT user_id, date_joined, is_tester FROM users) u LEFT JOIN c USING (user_id) LEFT JOIN p USING (user_id)
LEFT JOIN s USING (user_id) LEFT JOIN a USING (user_id) LEFT JOIN v USING (user_id)
"""
