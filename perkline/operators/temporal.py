"""Point-in-time joins against validity histories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def point_in_time_join(facts: DataFrame, history: DataFrame, keys: Sequence[str], at: Column | str,
                       columns: Mapping[str, str], how: str = "inner",
                       valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Attach the history versions valid at each fact's instant.

    A version matches when the keys are equal and ``valid_from <= at <=
    valid_to`` (both ends inclusive).  A NULL instant or a NULL ``valid_to``
    never matches.  Overlapping versions give one row each.  The plan is an
    equi-join on the keys with a residual range filter, so each key's few
    versions meet only that key's facts; a hot key on the fact side is split
    by adaptive skew-join handling.
    """
    h = history.select(*[F.col(k).alias(f"_h_{k}") for k in keys],
                       F.col(valid_from).alias("_h_from"), F.col(valid_to).alias("_h_to"),
                       *[F.col(src).alias(dst) for src, dst in columns.items()])
    inst = F.col(at) if isinstance(at, str) else at
    cond = [F.col(k) == F.col(f"_h_{k}") for k in keys]
    cond.append((F.col("_h_from") <= inst) & (inst <= F.col("_h_to")))
    joined = facts.join(h, cond, how)
    return joined.drop(*[f"_h_{k}" for k in keys], "_h_from", "_h_to")


def versions_at(history: DataFrame, instant, valid_from: str = "valid_from",
                valid_to: str = "valid_to") -> DataFrame:
    """History versions valid at one instant (both ends inclusive; NULL end never matches)."""
    at = F.lit(instant)
    return history.where((F.col(valid_from) <= at) & (at <= F.col(valid_to)))
