"""Join conditions and ordering keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_join_condition(left: str, right: str, keys: Sequence[str]) -> Column:
    """``left.k <=> right.k`` for every key: NULL pairs with NULL."""
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond
