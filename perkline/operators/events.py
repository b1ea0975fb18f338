"""Operators that combine event logs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkline.session import INPUT_BYTES_OF_TASK, size_of_files


def restrict_to_known(df: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows of ``df`` whose keys appear in ``parent`` (plain equality).

    The parent keys are de-duplicated first; the partial aggregation runs
    before the shuffle, so a parent with many rows per key ships one row per
    key and task.  A NULL key never matches, and a row of ``df`` is never
    multiplied by the number of matching parent rows.
    """
    known = parent.select(*keys)
    for k in keys:
        known = known.where(F.col(k).isNotNull())
    known = known.distinct()
    return df.join(known, list(keys), "left_semi").select(*df.columns)


def drop_known(df: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The complement of ``restrict_to_known``: rows whose keys have no parent."""
    known = parent.select(*keys).distinct()
    return df.join(known, list(keys), "left_anti").select(*df.columns)


def unify_events(frames: Mapping[str, DataFrame] | Sequence[DataFrame],
                 label: str | None = None) -> DataFrame:
    """Stack unlike event frames into one log (UNION ALL by column name).

    With a mapping, each frame is tagged with its key in column ``label``.
    Columns missing from a frame become NULL.
    """
    if isinstance(frames, Mapping):
        items = [f.withColumn(label, F.lit(k)) for k, f in frames.items()]
    else:
        items = list(frames)
    out = items[0]
    for f in items[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def lookup(df: DataFrame, dim: DataFrame, on: str | Sequence[str], columns: Mapping[str, str],
           how: str = "left") -> DataFrame:
    """Add dimension attributes by key: ``columns`` maps a dim column to its new name."""
    keys = [on] if isinstance(on, str) else list(on)
    picked = dim.select(*keys, *[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.join(picked, keys, how)


def with_columns(df: DataFrame, cols: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(cols))


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows by their keys to as many tasks as the session has shuffle partitions, or more for large inputs.

    Without this, Spark merges shuffled partitions by their compressed size, but
    several sorts and windows in a row need many times that size as memory.
    """
    spark = df.sparkSession
    by_size = -(-size_of_files(spark, df.inputFiles()) // INPUT_BYTES_OF_TASK)
    return df.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), by_size), *keys)
