"""Activity statuses of users, and of users within each plan: intervals, daily counts and single dates.

The latest registration or removal by the end of a day decides from which day on anything counts.  A day has the first
status that fits:

* ``REMOVED`` after a removal,
* ``REGISTRATION`` on the day of the registration itself,
* ``ACTIVE`` with a purchase in the last ``days`` days,
* ``INACTIVE`` if the app was opened within them,
* ``REGISTRATION`` if registered within them,
* else ``DORMANT``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkline.functions.time import days_between
from perkline.operators.events import deal_out, lookup
from perkline.operators.intervals import bounded_calendar, daily_stock
from perkline.plans.timelines import CARD_PLAN

LIVE_STATUSES = ("REGISTRATION", "ACTIVE", "INACTIVE", "DORMANT")
PLAN_COLUMNS = ["loyalty_plan", "loyalty_plan_company"]
#: What an event means for a status.
OPENS, CLOSES, BUYS, VISITS = "opens", "closes", "buys", "visits"


def _events(df: DataFrame, meaning: Column | str, *more: str) -> DataFrame:
    meaning = F.lit(meaning) if isinstance(meaning, str) else meaning
    return df.select("user_id", *more, "event_date_time", "event_id", meaning.alias("meaning"))


def _by_day(rows: DataFrame, keys: Sequence[str], opened: Column, closed: Column, bought: Column, visited: Column) -> DataFrame:
    return rows.groupBy(*keys, "day").agg(
        F.max(opened).alias("opened"), F.max(closed).alias("closed"),
        F.coalesce(F.bool_or(bought), F.lit(False)).alias("bought"), F.coalesce(F.bool_or(visited), F.lit(False)).alias("visited"))


def daily_activity(events: DataFrame, keys: Sequence[str], as_of: dt.date) -> DataFrame:
    """Events with a ``meaning`` summed up per key and day up to ``as_of``; a key with very many events has no more rows than days."""
    meaning, moment = F.col("meaning"), F.struct("event_date_time", "event_id", "meaning")
    dated = events.withColumn("day", F.to_date("event_date_time")).where(F.col("day") <= F.lit(as_of))
    return _by_day(dated, keys, F.when(meaning == OPENS, moment), F.when(meaning == CLOSES, moment), meaning == BUYS, meaning == VISITS)


def status_history(events: DataFrame, keys: Sequence[str], as_of: dt.date, days: int) -> DataFrame:
    """Status intervals per key up to ``as_of``, from events with a ``meaning``."""
    return status_intervals(daily_activity(events, keys, as_of), keys, as_of, days)


def status_intervals(activity: DataFrame, keys: Sequence[str], as_of: dt.date, days: int, every_change: bool = False,
                     from_opening: bool = False) -> DataFrame:
    """Status intervals per key up to ``as_of``, from its daily activity.

    A status can only change on a day with events, the day after, or ``days`` days after.  A registration always starts an
    interval; it has no previous status.  With ``every_change`` a registration and a removal on one day have an interval each,
    of which the first ends on the day it starts.  With ``from_opening`` nothing counts before the first registration.
    """
    day = F.col("day")
    lasting = F.when(F.col("opened").isNotNull() | F.col("bought") | F.col("visited"),
                     F.array(day, F.date_add(day, 1), F.date_add(day, days))).otherwise(F.array(day))
    points = activity.select(*keys, "opened", "closed", "bought", "visited", F.posexplode(lasting).alias("later", "day"))
    now = F.col("later") == 0
    daily = _by_day(points.where(F.col("day") <= F.lit(as_of)), keys, F.when(now, F.col("opened")), F.when(now, F.col("closed")),
                    now & F.col("bought"), now & F.col("visited"))

    so_far = Window.partitionBy(*keys).orderBy("day")
    last = lambda condition: F.max(F.when(condition, F.col("day"))).over(so_far)
    daily = daily.select("*", F.max(F.greatest("opened", "closed")).over(so_far).alias("turn"),
                         last(F.col("opened").isNotNull()).alias("registered"),
                         last(F.col("bought")).alias("purchase"), last(F.col("visited")).alias("visit"))
    if from_opening:
        daily = daily.where("registered IS NOT NULL")
    since = F.to_date("turn.event_date_time")
    recent = lambda c: (F.datediff("day", c) < days) & (since.isNull() | (F.col(c) >= since))
    registers = (F.col("turn.meaning") == OPENS) & (since == F.col("day"))
    status = (F.when(F.col("turn.meaning") == CLOSES, "REMOVED").when(registers, "REGISTRATION").when(recent("purchase"), "ACTIVE")
              .when(recent("visit"), "INACTIVE").when(recent("registered"), "REGISTRATION").otherwise("DORMANT"))
    both = F.col("opened").isNotNull() & F.col("closed").isNotNull()
    first = F.when(F.col("opened") < F.col("closed"), "REGISTRATION").otherwise("REMOVED")
    steps = F.when(both, F.array(first, status)).otherwise(F.array(status)) if every_change else F.array(status)
    rows = daily.select(*keys, "day", "registered", F.posexplode(steps).alias("step", "status"),
                        (F.col("registered") == F.col("day")).alias("registers"))

    in_order = Window.partitionBy(*keys).orderBy("day", "step")
    before = F.lag("status").over(in_order)
    kept = rows.withColumn("before", before).where(
        F.col("before").isNull() | (F.col("before") != F.col("status")) | (F.col("status") == "REGISTRATION") & F.col("registers"))
    until = F.lead("day").over(in_order)
    previous = lambda value: F.when(F.col("status") != "REGISTRATION", value)
    return kept.select(
        *keys, F.col("day").alias("status_from_date"), until.alias("status_to_date"),
        F.col("status").alias("current_status"),
        days_between("day", F.coalesce(until, F.lit(as_of))).alias("days_in_current_status"),
        previous(F.lag("status").over(in_order)).alias("previous_status"),
        previous(days_between(F.lag("day").over(in_order), "day")).alias("days_in_previous_status"),
        days_between("registered", "day").alias("days_since_registration"))


def with_one_brand(history: DataFrame, brands: DataFrame) -> DataFrame:
    """Add each user's brand: of several the first in alphabetical order, NULL for users without one."""
    return history.join(brands.groupBy("user_id").agg(F.min("brand").alias("brand")), "user_id", "left")


def _user_meaning() -> Column:
    kind = F.col("event_type")
    return F.when(kind == "CREATED", OPENS).when(kind == "DELETED", CLOSES).when(kind == "REFRESH", VISITS)


def user_activity(user_events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Everything that counts for a user's status, with its meaning."""
    return _events(user_events, _user_meaning()).where("meaning IS NOT NULL").union(_events(transactions, BUYS))


def user_status_history(user_events: DataFrame, transactions: DataFrame, brands: DataFrame, as_of: dt.date,
                        days: int = 30) -> DataFrame:
    """Status intervals of every known user, opened by sign-up and closed by deletion; one for each date at most."""
    return with_one_brand(status_history(user_activity(user_events, transactions), ["user_id"], as_of, days), brands)


def plan_status_history(user_events: DataFrame, card_adds: DataFrame, card_removals: DataFrame, transactions: DataFrame,
                        cards: DataFrame, brands: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Status intervals per user and plan, opened by a card's registration and closed by a card's removal.

    Opening the app counts for every plan that the user has registered by then.  Cards without a plan name are left out;
    a plan without a company is kept.
    """
    card = "loyalty_card_id"
    events = (_events(card_adds.where("event_type = 'SUCCESS'"), OPENS, card)
              .union(_events(card_removals, CLOSES, card)).union(_events(transactions, BUYS, card)))
    events = (lookup(deal_out(events, card), cards, card, CARD_PLAN).withColumnRenamed("loyalty_plan_name", "loyalty_plan")
              .where("loyalty_plan IS NOT NULL").select("user_id", *PLAN_COLUMNS, "event_date_time", "event_id", "meaning"))
    since = (events.where(F.col("meaning") == OPENS).groupBy("user_id", *PLAN_COLUMNS)
             .agg(F.min("event_date_time").alias("since")))
    visits = (user_events.where("event_type = 'REFRESH'").groupBy("user_id", F.to_date("event_date_time").alias("on"))
              .agg(F.max("event_date_time").alias("event_date_time"), F.max("event_id").alias("event_id")))
    visits = (deal_out(visits, "user_id").join(since, "user_id").where(F.col("event_date_time") >= F.col("since"))
              .select("user_id", *PLAN_COLUMNS, "event_date_time", "event_id", F.lit(VISITS).alias("meaning")))
    keys = ["user_id", *PLAN_COLUMNS]
    activity = deal_out(daily_activity(events.union(visits), keys, as_of), "user_id")
    history = status_intervals(activity, keys, as_of, days, every_change=True, from_opening=True)
    return with_one_brand(history, brands)


def status_snapshot(history: DataFrame, calendar: DataFrame, dims: Sequence[str], as_of: dt.date) -> DataFrame:
    """Daily number of keys in each status per ``dims``, up to ``as_of``.

    The recently registered count as inactive until they buy, so active, inactive and dormant add up to registered.
    """
    status = F.col("current_status")
    intervals = history.select(*dims, "current_status", F.col("status_from_date").alias("valid_from"),
                               F.col("status_to_date").alias("valid_to"))
    measures = {
        "active_state": status == "ACTIVE",
        "inactive_state": status.isin("INACTIVE", "REGISTRATION"),
        "dormant_state": status == "DORMANT",
        "registered_users": status.isin(*LIVE_STATUSES),
        "deregistered_users": status == "REMOVED",
    }
    return daily_stock(intervals, bounded_calendar(calendar, as_of), dims, measures, as_of, keep_uncounted=False)


def user_status_snapshot(history: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    return status_snapshot(history, calendar, ["brand"], as_of)


def plan_status_snapshot(history: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    return status_snapshot(history, calendar, ["brand", *PLAN_COLUMNS], as_of)


def plan_registrations_daily(history: DataFrame) -> DataFrame:
    """Daily plan registrations and removals per brand and plan; days with neither are left out."""
    status = F.col("current_status")
    registered = (status == "REGISTRATION") & (F.col("days_since_registration") == 0)
    return (history.where(registered | (status == "REMOVED"))
            .groupBy(F.col("status_from_date").alias("date"), "brand", *PLAN_COLUMNS)
            .agg(F.count_if(status == "REGISTRATION").alias("daily_registrations"),
                 F.count_if(status == "REMOVED").alias("daily_deregistrations")))


def user_status_on_date(history: DataFrame, on: dt.date) -> DataFrame:
    """Each user's status on one date, with the days spent in it so far."""
    day = F.lit(on)
    covers = (F.col("status_from_date") <= day) & (F.col("status_to_date").isNull() | (day < F.col("status_to_date")))
    return history.where(covers).select(
        day.alias("date"), "user_id", "brand", "current_status", "status_from_date", "status_to_date",
        days_between("status_from_date", day).alias("days_in_status"), "days_since_registration")
