"""How likely each current buyer is to stop buying, learned from earlier periods.

Time is cut into periods of equal length that end on the report date.  A buyer of one period has stopped if they buy nothing in
the next.  Two things describe a buyer: the days since their latest purchase and the number of days with purchases.  All that
the model needs is how many buyers of each such pair there were and how many of them stopped, so its training data has at most
``period_days`` squared rows for each of ``LEARNED_PERIODS`` periods, however large the tables are, and every run gives the same
model.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkline.operators.events import restrict_to_known
from perkline.sources.staging import known_users

#: How many finished periods are learned from at most.
LEARNED_PERIODS = 8

QUALITY_SCHEMA = "as_of date, buyers long, pairs_in_order double, mean_risk double, share_stopped double"


def buyers_by_period(transactions: DataFrame, user_events: DataFrame, as_of: dt.date, period_days: int) -> DataFrame:
    """Each buyer of each period: ``period`` (0 ends on ``as_of``, 1 before it, ...), ``last_purchase``, ``idle_days`` until the
    period's end, ``buying_days``, and ``stopped`` (NULL in period 0, whose future is unknown).

    Only rows up to ``as_of`` are read, those that make a user known included.  Repeated rows change nothing.
    """
    until = F.to_date("event_date_time") <= F.lit(as_of)
    known = known_users(user_events.where(until & F.col("event_type").isNotNull()))
    age = F.datediff(F.lit(as_of), F.to_date("event_date_time"))
    bought = (transactions.where(until & (age < (LEARNED_PERIODS + 1) * period_days))
              .select("user_id", F.floor(age / period_days).cast("int").alias("period"), (age % period_days).alias("idle_days")))
    per_period = restrict_to_known(bought, known, ["user_id"]).distinct().groupBy("user_id", "period").agg(
        F.min("idle_days").alias("idle_days"), F.count("*").alias("buying_days"))
    following = F.lag("period").over(Window.partitionBy("user_id").orderBy("period"))
    stopped = F.when(F.col("period") > 0, ~following.eqNullSafe(F.col("period") - 1))
    last = F.date_sub(F.lit(as_of), F.col("period") * period_days + F.col("idle_days"))
    return per_period.select("user_id", "period", last.alias("last_purchase"), "idle_days", "buying_days", stopped.alias("stopped"))


def _traits(idle: np.ndarray, days: np.ndarray, period_days: int) -> np.ndarray:
    share = idle / period_days
    return np.stack([np.ones(len(idle)), share, share ** 2, np.log(days)], axis=1)


def _chance(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(x @ weights)))


def fit(counts: np.ndarray, period_days: int, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression on rows of idle days, buying days, buyers and how many of them stopped.

    A slight pull towards 0 keeps the weights finite where all buyers stopped or none did, or where there are none.
    """
    idle, days, buyers, stopped = counts.reshape(-1, 4).T
    x, weights = _traits(idle, days, period_days), np.zeros(4)
    for _ in range(steps):
        chance = _chance(x, weights)
        slope = x.T @ (stopped - buyers * chance) - weights
        weights = weights + np.linalg.solve((x.T * (buyers * chance * (1 - chance))) @ x + np.eye(4), slope)
    return weights


def quality(counts: np.ndarray, weights: np.ndarray, period_days: int) -> tuple[float | None, float, float]:
    """Share of pairs of a buyer who stopped and one who went on in which the former has the higher risk (ties count half),
    mean risk, and share of buyers who stopped."""
    idle, days, buyers, stopped = counts.T
    risk = _chance(_traits(idle, days, period_days), weights)
    levels, level = np.unique(risk.round(12), return_inverse=True)
    gone, stayed = np.bincount(level, stopped, len(levels)), np.bincount(level, buyers - stopped, len(levels))
    pairs = gone.sum() * stayed.sum()
    ordered = float((gone * (np.cumsum(stayed) - stayed / 2)).sum() / pairs) if pairs else None
    return ordered, float((risk * buyers).sum() / buyers.sum()), float(stopped.sum() / buyers.sum())


def _risk(weights: np.ndarray, period_days: int) -> Column:
    share = F.col("idle_days") / F.lit(float(period_days))
    a, b, c, d = (F.lit(float(w)) for w in weights)
    return 1 / (1 + F.exp(-(a + b * share + c * share * share + d * F.log("buying_days"))))


def lapse_risk(transactions: DataFrame, user_events: DataFrame, as_of: dt.date, period_days: int) -> tuple[DataFrame, DataFrame]:
    """The risk of every buyer of the last period to buy nothing in the next, and the quality of such risks.

    Takes the raw tables.  The quality is that of a model for the latest finished period, learned only from the periods before
    it; it has no row if that period had no buyers.  The risks come from a model of all finished periods.
    """
    spark = transactions.sparkSession
    buyers = buyers_by_period(transactions, user_events, as_of, period_days)
    rows = (buyers.where("period > 0").groupBy("period", "idle_days", "buying_days")
            .agg(F.count("*").alias("buyers"), F.count_if("stopped").alias("stopped"))
            .orderBy("period", "idle_days", "buying_days").collect())
    counts = np.array([tuple(r) for r in rows], float).reshape(-1, 5)
    latest, earlier = counts[counts[:, 0] == 1, 1:], counts[counts[:, 0] > 1, 1:]
    report = []
    if len(latest):
        reached = quality(latest, fit(earlier, period_days), period_days)
        report = [(as_of - dt.timedelta(days=period_days), int(latest[:, 2].sum()), *reached)]
    scored = buyers.where("period = 0").select("user_id", "last_purchase", _risk(fit(counts[:, 1:], period_days), period_days).alias("risk"))
    return scored, spark.createDataFrame(report, QUALITY_SCHEMA)
