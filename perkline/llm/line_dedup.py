"""Removal of lines that many sites share.

Headers, footers and notices repeat across sites, while a text's own lines do not.  One HyperLogLog sketch of sites per
distinct line merges by aggregation; only lines whose estimate lies near the threshold are counted exactly.  The first
occurrence of each such line stays, so no content leaves the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.storage import read_documents, stored

MIN_SITES = 10
#: Relative distance from the threshold within which an estimate is not trusted: over six standard errors of the sketch.
NEAR = 0.1


def drop_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Remove every line found on ``min_sites`` or more distinct sites, but for its first occurrence.

    Takes ``doc_id``, ``text`` and ``source`` (the site); other columns pass through.  ``text`` loses the lines and
    ``removed_lines`` says how many.  Lines are compared without white space at their ends; blank lines stay.  The first
    occurrence is the one with the smallest id, then text, then place.  A NULL source is no site; a NULL text stays NULL;
    repeated rows are treated alike.
    """
    docs = docs.drop("removed_lines")
    split = F.split("text", "\n")
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source",
                        F.posexplode(F.transform(split, lambda x: F.trim(F.regexp_replace(x, r"[\r\t]", " "))))
                        .alias("place", "line")).where("line != ''")
    lines = stored(lines.select("doc_id", "text_hash", "source", "place", F.xxhash64("line").alias("line_a"),
                                F.hash("line").alias("line_b")), "lines")
    line = ["line_a", "line_b"]
    spread = lines.groupBy(*line).agg(
        F.count("*").alias("n"), F.hll_sketch_agg("source").alias("sites"),
        F.min(F.struct("doc_id", "text_hash", "place")).alias("first"))
    spread = stored(spread.where(F.col("n") >= min_sites)
                    .select(*line, "first", F.hll_sketch_estimate("sites").alias("sites")), "spread")
    unsure = spread.where(F.abs(F.col("sites") - min_sites) <= NEAR * min_sites + 1)
    exact = (lines.join(unsure.select(*line), line, "left_semi").groupBy(*line, "source").agg(F.lit(1).alias("one"))
             .groupBy(*line).agg(F.count("source").alias("exact")))
    shared = (spread.join(exact, line, "left").where(F.coalesce("exact", "sites") >= min_sites).select(*line, "first"))
    place = F.struct("doc_id", "text_hash", "place")
    gone = (lines.join(shared, line).where(~place.eqNullSafe(F.col("first")))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places")))
    split, places = F.split("docs.text", "\n"), F.col("gone.places")
    kept = F.filter(split, lambda x, i: ~F.array_contains(places, i))
    columns = [F.when(places.isNull(), F.col("docs.text")).otherwise(F.array_join(kept, "\n")).alias("text")
               if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns]
    same = F.col("docs.doc_id").eqNullSafe(F.col("gone.doc_id")) & (F.xxhash64("docs.text") == F.col("gone.text_hash"))
    return (docs.alias("docs").join(gone.alias("gone"), same, "left")
            .select(*columns, F.coalesce(F.size(places), F.lit(0)).alias("removed_lines")))


def documents_without_shared_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return drop_shared_lines(read_documents(spark, location).select("doc_id", "source", "text"))
