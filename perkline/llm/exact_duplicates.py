"""Equal texts by an extendible-hash index on shared files.

Every distinct text enters the index under a 64-bit key.  The index is a directory of buckets: it starts with one, and as
long as a bucket holds too many bytes it is split by the next bit of its keys, the directory doubling when it has no such
bit yet.  One owner task takes each bucket's range of keys, chains the texts that share a key, compares their bytes, and
writes the bucket's file.  Copies that arrive together enter as one text, so a text with very many copies reaches its owner
only once for each batch of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.storage import read_documents, stored
from perkline.llm.words import column_bytes, pieces

BUCKET_BYTES = 32 << 20
#: The directory never has more than 2 ** MAX_DEPTH entries; buckets of larger corpora hold more bytes instead.
MAX_DEPTH = 16
#: Texts are squeezed and compared with each other in parts of a batch of about this size.
ENTRY_BYTES = 32 << 20

#: Of equal texts the one with the most code points stays, then the smallest id, then the first row.
_NO_ID = np.iinfo(np.int64).max
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True

ENTRY_SCHEMA = ("doc_id long, row long, text_sha256 string, entry long, key long, n_bytes long, copies long, "
                "best_chars long, best_id long, best_row long, squeezed binary")
CHAIN_SCHEMA = "entry long, keep_id long, keep_row long, group_size long"


def squeeze(column: pa.Array) -> pa.Array:
    """The texts' bytes without space, tab, line feed, vertical tab, form feed and carriage return; NULL is empty."""
    data, offsets = column_bytes(column)
    white = _WHITE[data]
    ends = offsets - np.searchsorted(np.flatnonzero(white), offsets)
    return pa.Array.from_buffers(pa.large_binary(), len(column),
                                 [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[~white])])


def _first_of_each(groups: np.ndarray, chars: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The place of the member that stays, for each group in ascending order."""
    order = np.lexsort((rows, ids, -chars, groups))
    return order[np.searchsorted(groups[order], np.arange(groups.max() + 1))]


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document; the first of equal texts also carries the text, its key and the copies' best member."""
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("text_sha256", pa.string())]
                       + [(c, pa.int64()) for c in ("entry", "key", "n_bytes", "copies", "best_chars", "best_id", "best_row")]
                       + [("squeezed", pa.binary())])
    for batch in batches:
        for start, end in pieces(batch["text"], ENTRY_BYTES):
            some = batch.slice(start, end - start)
            coded = squeeze(some["text"]).dictionary_encode()
            texts, group = coded.dictionary.cast(pa.binary()), np.asarray(coded.indices).astype(np.int64)
            digests = [hashlib.sha256(t.as_buffer()).digest() for t in texts]
            rows = np.asarray(some["row"])
            chars = np.asarray(some["n_chars"])
            ids = np.asarray(some["doc_id"].fill_null(_NO_ID))
            best = _first_of_each(group, chars, ids, rows)
            first = np.unique(group, return_index=True)[1]
            lead = np.zeros(len(some), bool)
            lead[first] = True

            def of_leads(values: np.ndarray) -> pa.Array:
                return pa.array(np.asarray(values)[group], pa.int64(), mask=~lead)

            yield pa.RecordBatch.from_arrays([
                some["doc_id"], some["row"], pa.array([d.hex() for d in digests]).take(pa.array(group)),
                pa.array(rows[first][group]), of_leads([int.from_bytes(d[:8], "big", signed=True) for d in digests]),
                of_leads([len(t.as_buffer()) for t in texts]), of_leads(np.bincount(group)), of_leads(chars[best]),
                of_leads(ids[best]), of_leads(rows[best]), texts.take(pa.array(group, mask=~lead))], schema=schema)


def split_buckets(filled: np.ndarray, capacity: float) -> np.ndarray:
    """The bucket of each directory entry, given the bytes below each of the 2 ** n longest prefixes.

    A bucket over ``capacity`` is split by its next bit, as long as there is one.  The directory is as deep as its deepest
    bucket, so the result has one entry for each prefix of that many bits; buckets are numbered in the order of their keys.
    """
    deepest = int(np.log2(len(filled)))
    depth = np.full(len(filled), deepest)
    for bits in range(deepest - 1, -1, -1):
        fits = filled.reshape(2 ** bits, -1).sum(axis=1) <= capacity
        depth[np.repeat(fits, 2 ** (deepest - bits))] = bits
    entries = depth[::2 ** (deepest - int(depth.max()))]
    starts = np.arange(len(entries)) % 2 ** (int(depth.max()) - entries) == 0
    return np.cumsum(starts) - 1


def _prefix(bits: int):
    """The first ``bits`` bits of a key, as a number from 0."""
    return F.shiftrightunsigned("key", 64 - bits).cast("int") if bits else F.lit(0)


def _directory(entries: DataFrame) -> tuple[DataFrame, int, int]:
    """The directory (prefix, bucket), the bits of its prefixes and the number of buckets."""
    filled = np.zeros(2 ** MAX_DEPTH)
    for r in entries.groupBy(_prefix(MAX_DEPTH).alias("prefix")).agg(F.sum("n_bytes").alias("n")).collect():
        filled[r["prefix"]] = r["n"]
    buckets = split_buckets(filled, max(BUCKET_BYTES, 4 * filled.sum() / 2 ** MAX_DEPTH))
    table = entries.sparkSession.createDataFrame(list(enumerate(buckets.tolist())), "prefix int, bucket int")
    return table, int(np.log2(len(buckets))), int(buckets[-1]) + 1


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stays of each text in a bucket, given its entries in the order of their keys."""
    names = ("entry", "copies", "best_chars", "best_id", "best_row")
    key, chain = None, []

    def settled() -> Iterator[pa.RecordBatch]:
        for _, members in chain:
            entry, copies, chars, ids, rows = np.array(members, np.int64).T
            best = _first_of_each(np.zeros(len(entry), np.int64), chars, ids, rows)[0]
            n = len(entry)
            keep_id = pa.array(np.full(n, ids[best]), mask=np.full(n, ids[best] == _NO_ID))
            yield pa.RecordBatch.from_arrays(
                [pa.array(entry), keep_id, pa.array(np.full(n, rows[best])), pa.array(np.full(n, copies.sum()))],
                ["entry", "keep_id", "keep_row", "group_size"])

    def joined(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts:
            yield pa.Table.from_batches(parts).combine_chunks().to_batches()[0]

    for batch in batches:
        done = []
        members = zip(*(np.asarray(batch[c]).tolist() for c in names))
        for new, text, member in zip(np.asarray(batch["key"]).tolist(), batch["squeezed"], members):
            text = text.as_buffer()
            if new != key:
                done += settled()
                key, chain = new, []
            same = next((m for t, m in chain if t.equals(text)), None)
            if same is None:
                chain.append((text, [member]))
            else:
                same.append(member)
        # A chain that goes on in the next batch must not keep this one in memory.
        chain = [(pa.py_buffer(t.to_pybytes()), m) for t, m in chain]
        yield from joined(done)
    yield from joined(list(settled()))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Each document with the equal one that stays.

    Takes ``doc_id`` and ``text`` and returns one row per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Texts are equal when their bytes are, white space left out; NULL counts as empty, and all empty and
    blank texts are equal.  The row with the most code points stays, then the one with the smallest id; rows without an id
    come last, and of rows that agree in all of this exactly one is ``kept``.  Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                       F.monotonically_increasing_id().alias("row"))
    entered = stored(rows.mapInArrow(_enter, ENTRY_SCHEMA), "entered-texts")
    entries = entered.where("copies IS NOT NULL").drop("doc_id", "row", "text_sha256")
    directory, bits, buckets = _directory(entries)
    routed = entries.withColumn("prefix", _prefix(bits)).join(F.broadcast(directory), "prefix")
    index = stored(routed.repartitionById(buckets, "bucket").sortWithinPartitions("key", "entry")
                   .select("entry", "key", "copies", "best_chars", "best_id", "best_row", "squeezed")
                   .mapInArrow(_chain, CHAIN_SCHEMA), "text-index")
    return (entered.select("doc_id", "row", "text_sha256", "entry").join(index, "entry")
            .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the one of its equals that stays."""
    return exact_duplicates(read_documents(spark, location))
