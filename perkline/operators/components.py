"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.session import checkpoint_dir, remove_folder


def star_links(rows: DataFrame, member: str, value: str) -> DataFrame:
    """Links ``a`` > ``b`` that join all members sharing a value, each to the smallest of them.

    A value shared by n members gives n - 1 links, not a pair for every two.  NULL members and values link nobody.
    """
    pairs = rows.where(F.col(member).isNotNull() & F.col(value).isNotNull()).select(member, value).distinct()
    least = pairs.groupBy(value).agg(F.min(member).alias("b"))
    return pairs.join(least, value).where(F.col(member) > F.col("b")).select(F.col(member).alias("a"), "b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the smallest id reachable, for every id that ``links`` (``a``, ``b``) names.

    Each pass links the larger neighbours of every id to its smallest neighbour, then the smaller ones likewise.  Both
    steps keep the groups and never add links, and the number of passes grows with the logarithm of a chain's length,
    not with the length.  It ends when all links of a group lead to its smallest id.  Only minima are gathered per id, so
    an id with very many links is no more than a skewed join key.  Every pass is written to the checkpoint folder; the
    pass before it is then deleted.
    """
    spark = links.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/groups-{uuid.uuid4().hex}"

    def stored(rows: DataFrame, step: int) -> DataFrame:
        rows.write.parquet(f"{folder}/{step}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{step}")

    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, step = stored(ordered.distinct(), 0), 0
    # Done when every id has one link and no id is both the larger and the smaller end of one.
    while _unfinished(now):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
        large = now.select(F.col("b").alias("a"), F.col("a").alias("other")).join(least, "a").select(
            F.col("other").alias("a"), F.col("least").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        step += 1
        now = stored(small.select("link.*").where("a != b").distinct(), step)
        remove_folder(spark, f"{folder}/{step - 1}")
    return now.select(F.col("a").alias("id"), F.col("b").alias("group_id")).unionByName(
        now.select(F.col("b").alias("id"), F.col("b").alias("group_id")).distinct())


def _unfinished(links: DataFrame) -> bool:
    roots = links.select(F.col("b").alias("a")).distinct()
    repeated = links.groupBy("a").count().where("count > 1").select("a")
    return not links.join(roots, "a", "left_semi").select("a").unionByName(repeated).isEmpty()
