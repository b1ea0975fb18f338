"""Packing documents into training sequences by powers of two.

Each document's ids are cut into whole sequences and then into pieces whose lengths are the binary digits of what is
left.  A piece is a sequence of its own: no sequence crosses documents and none is padded.  Sequences of one length
form a bucket, so a batch drawn from a bucket is rectangular.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.storage import read_documents
from perkline.llm.tokens import ENCODED_BYTES, TOKENIZER_FILE, encoder
from perkline.llm.words import pieces

SEQUENCE_TOKENS = 2048
END_ID = 1
PACKED_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def binary_lengths(n: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """``n`` as a sum of powers of two in falling order, none above ``longest``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str = TOKENIZER_FILE, longest: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """The training sequences of all documents, one row each.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``, ``start`` (the document's ids before
    the sequence), ``length``, ``doc_tokens`` (the document's ids with the end id), ``ids`` (little-endian unsigned
    32-bit) and ``sequence_id``.  The ids of equally long sequences form one range.  A NULL or empty text gives the end
    id alone; repeated rows are packed each.  ``longest`` has to be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for row, last in pieces(batch["text"], ENCODED_BYTES):
                some = batch.slice(row, last - row)
                rows = []
                ids, bounds = encode(some["text"])
                for doc_id, begin, stop in zip(some["doc_id"].to_pylist(), bounds, bounds[1:]):
                    own, start, n = ids[begin:stop].tobytes() + end, 0, int(stop - begin) + 1
                    for length in binary_lengths(n, longest):
                        rows.append((doc_id, start, length, n, own[4 * start:4 * (start + length)]))
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])

    bucket = F.log2("length").cast("long") * F.lit(1 << 58)
    return (docs.select("doc_id", "text").mapInArrow(cut, PACKED_SCHEMA)
            .withColumn("sequence_id", bucket + F.monotonically_increasing_id()))


def write_buckets(packed: DataFrame, folder: str) -> None:
    """Store sequences in one subfolder per length, for readers that draw equally long ones."""
    packed.write.partitionBy("length").parquet(folder)


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids instead of the ids."""
    return pack_documents(read_documents(spark, location)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))
