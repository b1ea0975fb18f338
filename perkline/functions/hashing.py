"""Pseudonymisation of identifying values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pseudonymise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value by the lower-case hex MD5 of its UTF-8 text; NULL stays.

    The hash is unsalted: equal values stay linkable and short codes can be
    recovered by brute force, so this is pseudonymisation, not anonymisation.
    """
    return df.withColumns({c: F.md5(F.col(c).cast("string")) for c in columns})
