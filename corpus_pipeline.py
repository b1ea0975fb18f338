"""From raw documents to training sequences.

Each stage takes the documents that the stage before it kept and returns those that it keeps, with the same columns; the
last returns packed sequences.  ``run`` stores every stage's result on shared storage, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm import contamination, language, line_dedup, near_duplicates, packing
from perkline.llm.storage import read_documents, stored


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """The documents with numbers for names, but for the columns that a stage uses: none can clash with the stage's own."""
    return docs.select(*[F.col(f"`{c}`").alias(c if c in used else f"column {i}") for i, c in enumerate(docs.columns)])


def _restored(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` under their names, from rows that went through a stage."""
    return rows.select(*[F.col(c if c in used else f"`column {i}`").alias(c) for i, c in enumerate(docs.columns)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents without letters (NULL and empty ones too) and those that read like none of the corpus's languages."""
    found = language.identify(_apart(docs, "text"), language.train(docs))
    return _restored(found.where("NOT rejected"), docs, "text")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut lines that many sites share out of the texts; every document stays, and ``n_chars`` follows the text."""
    used = ("doc_id", "text", "source")
    cleaned = _restored(line_dedup.drop_shared_lines(_apart(docs, *used)), docs, *used)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    kept = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{location.rstrip('/')}/benchmark.parquet")
    found = contamination.benchmark_copies(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Training sequences of all documents."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark copies", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents below ``location``."""
    docs = read_documents(spark, location)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
