"""Training documents that contain passages of a benchmark.

Runs of four words are the seeds.  A bit table of fixed size, built from the benchmark's seeds, picks out the corpus's
occurrences.  Of each few neighbouring seeds of an item the one that the corpus has least often is kept, so a common phrase
brings no documents together, while every longer unbroken part of an item keeps a seed.  Documents and items that share one
are aligned word by word around it (Smith-Waterman), so edited copies count as well, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkline.llm.storage import read_documents, stored
from perkline.llm.words import column_bytes, pieces, shingle_hashes, word_hashes

SEED_WORDS = 4
#: Of so many neighbouring seeds the rarest is kept: parts of ``SEED_WORDS + STRETCH - 1`` unchanged words are always found.
STRETCH = 4
#: Scores of an equal word, another word and a gap; the share of an item's full score that makes a copy.
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
MIN_SIMILARITY = 0.5
#: An alignment that scores as much as so many equal words makes a copy, however long the item is.
ENOUGH_WORDS = 30
#: Words of 64 bits in the table that picks out seeds.
TABLE_WORDS = 1 << 18

SEED_SCHEMA = "seed long, id long, place long, words long"
COPY_SCHEMA = "doc_id long, item_id long, similarity double, place long"


def seeds(rows: DataFrame, table: np.ndarray | None = None) -> DataFrame:
    """All runs of ``SEED_WORDS`` words of the texts of ``rows`` (``id``, ``text``), if a table is given only those in it.

    ``place`` is the run's first word and ``words`` the text's number of words; a shorter text is one run.
    """
    shared = None if table is None else rows.sparkSession.sparkContext.broadcast(table)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end in pieces(batch["text"]):
                some = batch.slice(row, end - row)
                words, _, _, bounds = word_hashes(*column_bytes(some["text"]))
                runs, starts = shingle_hashes(words, bounds, SEED_WORDS)
                at = np.arange(len(runs))
                if shared is not None:
                    bits = shared.value[(runs >> np.uint64(6)) % np.uint64(TABLE_WORDS)]
                    at = np.flatnonzero(bits >> (runs & np.uint64(63)) & np.uint64(1))
                owner = np.searchsorted(starts, at, side="right") - 1
                yield pa.RecordBatch.from_pydict({
                    "seed": runs[at].view(np.int64), "id": some["id"].take(pa.array(owner)), "place": at - starts[owner],
                    "words": np.diff(bounds)[owner]})

    return rows.select("id", "text").mapInArrow(find, SEED_SCHEMA)


def _bit_table(found: DataFrame) -> np.ndarray:
    """One bit per seed; no more than ``TABLE_WORDS`` rows reach the driver, however many seeds there are."""
    word = F.pmod(F.shiftrightunsigned("seed", 6), F.lit(TABLE_WORDS))
    bit = F.expr("shiftleft(1L, cast(seed & 63 AS int))")
    rows = found.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(TABLE_WORDS, np.uint64)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def rare_seeds(known: DataFrame, hits: DataFrame) -> DataFrame:
    """The seeds of each item that are the rarest of some ``STRETCH`` neighbours, by their number of ``hits``."""
    counted = known.join(hits.groupBy("seed").agg(F.count("*").alias("n")), "seed", "left").fillna(0, ["n"])
    in_order = Window.partitionBy("item_id", "words").orderBy("item_place")
    rarest = F.min(F.struct("n", "seed", "item_place")).over(in_order.rowsBetween(0, STRETCH - 1))
    last = F.max("item_place").over(Window.partitionBy("item_id", "words"))
    whole = (F.col("item_place") == 0) | (F.col("item_place") + STRETCH - 1 <= last)
    return (counted.select("item_id", "words", rarest.alias("r"), whole.alias("whole")).where("whole")
            .select("item_id", "words", "r.seed", "r.item_place").distinct())


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """The best local alignment of two word sequences as a share of the item's full score."""
    if not len(item) or not len(passage):
        return 0.0
    slope = -GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + slope) - slope
        best = max(best, row.max())
    return float(best / (MATCH * len(item)))


def _align_rows(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Align each document with the items listed for it; pairs that are no copies are left out."""
    for batch in batches:
        for i in range(len(batch)):
            words, out = word_hashes(*column_bytes(batch["text"].slice(i, 1)))[0], []
            listed = batch["items"][i].values
            for item_id, place, text in zip(*(listed.field(c) for c in ("item_id", "place", "item_text"))):
                item = word_hashes(*column_bytes(pa.array([text.as_py()])))[0]
                place, n = place.as_py(), len(item)
                passage = words[max(0, place - n):place + 2 * n]
                # No alignment scores more than the item's words that the passage has at all.
                enough = min(least, ENOUGH_WORDS / max(n, 1))
                if np.isin(item, passage).sum() / max(n, 1) >= enough:
                    similarity = align(item, passage)
                    if similarity >= enough:
                        out.append((batch["doc_id"][i].as_py(), item_id.as_py(), similarity, place))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)],
                                                 ["doc_id", "item_id", "similarity", "place"])


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains whole, in part or edited.

    Takes ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of ``benchmark``; other columns are ignored.
    Returns ``doc_id``, ``item_id``, ``similarity`` (share of the item's full alignment score) and ``place`` (about
    where in the document, in words).  The share is ``least`` or more, or worth ``ENOUGH_WORDS`` equal words.  NULL and empty texts match nothing, nor do rows without an id.
    Items of fewer than four words are found only as whole documents.  Repeated rows count once.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    items = benchmark.where("item_id IS NOT NULL").select("item_id", F.col("text").alias("item_text")).distinct()
    known = stored(seeds(items.select(F.col("item_id").alias("id"), F.col("item_text").alias("text")))
                   .withColumnRenamed("id", "item_id").withColumnRenamed("place", "item_place"), "item-seeds")
    hits = stored(seeds(docs.withColumnRenamed("doc_id", "id"), _bit_table(known)).select(
        "seed", F.col("id").alias("doc_id"), "place"), "seed-hits")
    known = rare_seeds(known, hits)
    near = F.floor((F.col("place") - F.col("item_place")) / F.col("words")) * F.col("words")
    candidates = (hits.join(known, "seed").select("doc_id", "item_id", F.greatest(near, F.lit(0)).alias("place")).distinct()
                  .join(items, "item_id").groupBy("doc_id")
                  .agg(F.collect_list(F.struct("item_id", "place", "item_text")).alias("items")))
    found = (docs.join(candidates, "doc_id").select("doc_id", "text", "items")
             .mapInArrow(partial(_align_rows, least=least), COPY_SCHEMA))
    return (found.groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", "place")).alias("best")).select("doc_id", "item_id", "best.*"))


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document of the corpus that contains a benchmark item, with the item."""
    benchmark = spark.read.parquet(f"{location.rstrip('/')}/benchmark.parquet")
    return benchmark_copies(read_documents(spark, location), benchmark)
