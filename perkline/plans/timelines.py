"""Shared transformations that several reports read.

``user_brands``        every (user, non-empty brand) pair
``user_timeline``      one activity log per user, refreshes copied per card registration
``partner_timeline``   the partner channel's user and card events in one log
``journey_events``     card adds of each journey together with removals of those cards
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.operators.events import lookup, unify_events
from perkline.operators.lifecycle import fan_out_to_prior

JOIN_AUTH_TYPES = ("JOIN", "REGISTER")
LINK_AUTH_TYPES = ("AUTH", "ADD AUTH")

# Card attributes every card event takes from the card dimension.
CARD_PLAN = {"loyalty_plan_name": "loyalty_plan_name", "loyalty_plan_company": "loyalty_plan_company"}


def journey_of(auth_type_col: str = "auth_type"):
    """JOIN for join and register adds, LINK for auth and add-auth adds, else NULL."""
    a = F.col(auth_type_col)
    return F.when(a.isin(*JOIN_AUTH_TYPES), "JOIN").when(a.isin(*LINK_AUTH_TYPES), "LINK")


def user_brands(user_events: DataFrame, card_adds: DataFrame) -> DataFrame:
    """Distinct (user_id, brand) pairs with a non-empty brand, from both inputs.

    Brands are compared exactly.  A user may have several brands, and every
    report that joins this table repeats that user's rows once per brand.
    """
    pairs = user_events.select("user_id", "brand").unionByName(card_adds.select("user_id", "brand"))
    return pairs.where(F.col("brand").isNotNull() & (F.col("brand") != "")).distinct()


def with_brands(df: DataFrame, brands: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Repeat each row once per brand of its user; NULL brand if the user has none."""
    b = brands.withColumnRenamed("user_id", user_col) if user_col != "user_id" else brands
    return df.join(b, user_col, "left")


def partner_timeline(user_events: DataFrame, card_adds: DataFrame, card_removals: DataFrame,
                     cards: DataFrame, channel: str) -> DataFrame:
    """The partner channel's user registrations and deletions, card registrations
    (``LC_REGISTER``) and card removals (``LC_REMOVE``) in one log.

    User events keep their own type and carry no plan; card events take plan
    name and company from the card dimension.  Nothing is de-duplicated.
    """
    cols = ["user_id", "external_user_ref", "brand", "event_date_time", "event_id"]
    users = (user_events
             .where((F.col("channel") == channel) & (F.col("event_type") != "REFRESH"))
             .select(*cols, F.col("event_type").alias("event")))
    card_rows = unify_events([
        card_adds.where((F.col("channel") == channel) & (F.col("event_type") == "SUCCESS"))
                 .select(*cols, "loyalty_card_id", F.lit("LC_REGISTER").alias("event")),
        card_removals.where(F.col("channel") == channel)
                     .select(*cols, "loyalty_card_id", F.lit("LC_REMOVE").alias("event")),
    ])
    card_rows = lookup(card_rows, cards, "loyalty_card_id", CARD_PLAN).drop("loyalty_card_id")
    out = unify_events([users, card_rows])
    return out.select("user_id", "external_user_ref", "brand", "event_date_time", "event",
                      "loyalty_plan_name", "loyalty_plan_company", "event_id")


def journey_events(card_adds: DataFrame, card_removals: DataFrame) -> DataFrame:
    """Each journey's adds plus, as ``REMOVED``, every removal of a card that some
    add of that journey shares (card, channel, user) with, whatever that add's
    outcome or time.  Rows are de-duplicated over all columns; one pass serves
    both journeys, named in ``journey``.

    The removals, a small part, are dealt by their own id: adds and removals
    both dealt by user would be taken for one table dealt by user, which fails
    when Spark changes the join of the removals while the query runs."""
    cols = ["event_id", "event_date_time", "event_type", "loyalty_card_id", "channel", "user_id", "journey"]
    keys = ["loyalty_card_id", "channel", "user_id"]
    adds = card_adds.withColumn("journey", journey_of()).where(F.col("journey").isNotNull()).select(*cols)
    removed = (card_removals.select("event_id", "event_date_time", F.lit("REMOVED").alias("event_type"), *keys)
               .join(adds.select(*keys, "journey").distinct(), keys, "inner"))
    return adds.unionByName(removed.repartition("event_id")).distinct()


def events_of_journey(events: DataFrame, journey: str) -> DataFrame:
    """The part of ``journey_events`` that belongs to one journey, JOIN or LINK."""
    return events.where(F.col("journey") == journey).drop("journey")


def lifecycle_events(user_events: DataFrame) -> DataFrame:
    """Valid registrations and deletions of each user.

    Over all of a user's typed events ordered by time and event id, a CREATED
    becomes ``CREATE`` only if the next event is DELETED or absent, and that
    DELETED becomes ``DELETE`` at its own time and id.  Any other CREATED or
    DELETED is dropped, so created-refresh-deleted yields neither.
    """
    from perkline.operators.lifecycle import pair_open_close

    return pair_open_close(user_events, ["user_id"], "event_date_time", "event_id", "event_type",
                           "CREATED", "DELETED", "CREATE", "DELETE")


def user_timeline(user_events: DataFrame, card_adds: DataFrame, card_removals: DataFrame,
                  transactions: DataFrame, cards: DataFrame, brands: DataFrame) -> DataFrame:
    """One activity log per user: CREATE, DELETE, REFRESH, TRANSACT, LC_REGISTER and LC_REMOVE.

    Card events and transactions take the plan name (as ``loyalty_plan``) and
    company from the card dimension.  Every row is repeated per brand of its
    user (NULL brand if none).  Finally each REFRESH is replaced by one copy per
    LC_REGISTER of the same user and brand at a strictly earlier time, taking
    that registration's plan; a refresh without one stays once with no plan.
    Only refreshes are joined to registrations, and the other rows are stacked
    back, so the timeline is never joined to itself whole.
    """
    cols = ["user_id", "event_date_time", "event_id"]
    lifecycle = lifecycle_events(user_events)
    refreshes = user_events.where(F.col("event_type") == "REFRESH").select(*cols, F.lit("REFRESH").alias("event"))
    card_rows = unify_events([
        transactions.select(*cols, "loyalty_card_id", F.lit("TRANSACT").alias("event")),
        card_adds.where(F.col("event_type") == "SUCCESS").select(*cols, "loyalty_card_id",
                                                                 F.lit("LC_REGISTER").alias("event")),
        card_removals.select(*cols, "loyalty_card_id", F.lit("LC_REMOVE").alias("event")),
    ])
    card_rows = lookup(card_rows, cards, "loyalty_card_id",
                       {"loyalty_plan_name": "loyalty_plan", "loyalty_plan_company": "loyalty_plan_company"}
                       ).drop("loyalty_card_id")
    others = with_brands(unify_events([lifecycle, card_rows]), brands)
    refreshes = with_brands(refreshes, brands)
    regs = with_brands(card_rows.where(F.col("event") == "LC_REGISTER"), brands)
    fanned = fan_out_to_prior(refreshes.withColumns({"loyalty_plan": F.lit(None).cast("string"),
                                                     "loyalty_plan_company": F.lit(None).cast("string")}),
                              regs, ["user_id", "brand"], "event_date_time", ["loyalty_plan", "loyalty_plan_company"])
    out = unify_events([others, fanned])
    return out.select("user_id", "event_date_time", "event", "loyalty_plan", "loyalty_plan_company", "brand",
                      "event_id")
