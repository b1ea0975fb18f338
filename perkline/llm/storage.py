"""Intermediate tables on shared storage, and documents in id order."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.session import checkpoint_dir


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/documents.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back: several readers share one run, and a lost
    executor costs no more than the tasks that it was running."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_id_order(docs: DataFrame, with_next: bool = False) -> DataFrame:
    """``doc_id`` and ``text`` in partitions that hold ascending, separate ranges of ids, sorted within.

    The column ``part`` numbers the ranges.  With ``with_next`` each range ends with a copy of the first
    document of the range after it (the last range: of the first), marked by ``ahead``.  Documents without
    an id come first; documents with one id are ordered by their text.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.25 / n))) if n > 1 else []
    part: Column = F.lit(0)
    if cuts:
        limits = F.array(*[F.lit(int(c)) for c in cuts])
        part = F.coalesce(F.size(F.filter(limits, lambda c: c < F.col("doc_id"))), F.lit(0))
    rows = docs.select("doc_id", "text", part.alias("part"))
    if with_next:
        key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
        firsts = sorted((r[0], r[1]) for r in rows.groupBy("part").agg(F.min(key)).collect())
        places = [F.struct(F.col("part"), F.lit(False).alias("ahead"))]
        before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
        target = F.lit(None).cast("int")
        if before:
            target = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[key]
        copy = F.struct(target.alias("part"), F.lit(True).alias("ahead"))
        place = F.explode(F.when(target.isNotNull(), F.array(*places, copy)).otherwise(F.array(*places)))
        rows = rows.select("doc_id", "text", place.alias("place")).select("doc_id", "text", "place.*")
    order = (["ahead"] if with_next else []) + ["doc_id", F.xxhash64("text")]
    return rows.repartitionById(len(cuts) + 1, "part").sortWithinPartitions(*order)
