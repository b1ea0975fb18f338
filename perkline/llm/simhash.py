"""SimHash fingerprints of whole texts, and the search for near fingerprints.

Every run of five words votes, once for each time that it occurs, on each of the 256 bits of the fingerprint.
The share of equal bits gives the angle between two texts' shingle counts, so texts that share nothing agree on
half of the bits.  Near fingerprints are found through block tables: cut into ``radius + 1`` blocks, two
fingerprints within the radius agree on one whole block at least, so one table per block, keyed by that block,
finds every pair.  Near-duplicates differ in far more bits than such blocks can tell apart; to count them, the
fingerprints asked for are compared with all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.storage import in_id_order, read_documents, stored
from perkline.llm.words import column_bytes, mix, pieces, shingle_hashes, word_hashes

BITS = 256
RADIUS = 7
#: Texts with three quarters of their shingles in common differ in 44 bits on average, with a standard deviation of 6.
SIMILAR_BITS = 50
#: Fingerprints that are compared with all others in one pass.
ASKED = 1 << 19
_VOTERS = 1 << 17


def fingerprints(column: pa.Array) -> np.ndarray:
    """One row of 32 bytes per text; texts without words get zeros."""
    out = np.zeros((len(column), BITS // 8), np.uint8)
    for row, end in pieces(column):
        words, _, _, bounds = word_hashes(*column_bytes(column.slice(row, end - row)))
        shingles, bounds = shingle_hashes(words, bounds)
        ones = np.zeros((end - row, BITS), np.int64)
        for at in range(0, len(shingles), _VOTERS):
            voters = shingles[at:at + _VOTERS]
            _add_votes(ones, voters, np.clip(bounds - at, 0, len(voters)))
        out[row:end] = np.packbits(2 * ones > np.diff(bounds)[:, None], axis=1)
    return out


def _add_votes(ones: np.ndarray, shingles: np.ndarray, bounds: np.ndarray) -> None:
    """Count for each text and bit how many shingles have the bit set.

    Eight byte-wide counters are added at once as one 64-bit number, over 255 rows at most.
    """
    hashes = np.stack([mix(shingles, seed) for seed in range(BITS // 64)], axis=1)
    lanes = np.unpackbits(hashes.view(np.uint8), axis=1).view(np.uint64)
    counts = np.diff(bounds)
    full = np.flatnonzero(counts)
    runs = -(-counts[full] // 255)
    first = np.concatenate([[0], np.cumsum(runs)[:-1]])
    cuts = np.repeat(bounds[full], runs) + 255 * (np.arange(runs.sum()) - np.repeat(first, runs))
    sums = np.add.reduceat(lanes, cuts, axis=0).view(np.uint8)
    ones[full] += np.add.reduceat(sums.astype(np.int64), first, axis=0)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine that the share of differing bits stands for, 0 to 1."""
    differing = np.bitwise_count(a ^ b).sum(axis=1)
    return np.clip(np.cos(np.pi * differing / BITS), 0.0, 1.0)


FINGERPRINT_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                      "near_edited double, near_next double")


def with_half_of_next(text: str, after: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``after``."""
    half = len(text) // 2
    return text[:len(text) - half] + after[:half]


def _fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: pa.Table | None = None
    for batch in batches:
        for row, end in pieces(batch["text"]):
            table = pa.Table.from_batches([batch.slice(row, end - row)])
            table = pa.concat_tables([held, table]).combine_chunks() if held else table
            ahead = table["ahead"].to_numpy()
            if held is not None and ahead[0]:
                return
            n = min(len(table) - 1, int(np.argmax(ahead)) if ahead.any() else len(table))
            if n:
                yield _compare_with_next(table.slice(0, n + 1))
            held = table.slice(n)


def _compare_with_next(table: pa.Table) -> pa.RecordBatch:
    """All rows but the last, each against the next."""
    texts = [t or "" for t in table["text"].to_pylist()]
    edited = [with_half_of_next(t, after) for t, after in zip(texts, texts[1:])]
    own, changed = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
    return pa.RecordBatch.from_pydict({
        "doc_id": table["doc_id"].combine_chunks()[:-1],
        "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
        "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited],
        "fingerprint": [f.tobytes().hex() for f in own[:-1]],
        "edited_fingerprint": [f.tobytes().hex() for f in changed],
        "near_edited": likeness(own[:-1], changed),
        "near_next": likeness(own[:-1], own[1:]),
    })


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its text with the last half exchanged for the next document's first.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A NULL text counts as empty, and texts without
    words share one fingerprint.  The document after the last is the first.  Repeated rows are kept.
    """
    return in_id_order(docs, with_next=True).mapInArrow(_fingerprint_rows, FINGERPRINT_SCHEMA)


def _numbers(fingerprint: Column) -> list[Column]:
    return [F.conv(F.substring(fingerprint, 1 + 16 * i, 16), 16, -10).cast("long") for i in range(BITS // 64)]


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs (``query``, ``fingerprint``, ``distance``) within ``radius`` differing bits.

    Both inputs have a column ``fingerprint``; equal ones are looked up once, and NULL ones never.
    ``radius + 1`` has to divide the 64 hexadecimal digits into equal blocks.
    """
    blocks = radius + 1
    digits = BITS // 4 // blocks
    if digits * blocks != BITS // 4:
        raise ValueError(f"radius + 1 must divide {BITS // 4}")

    def table(df: DataFrame, name: str) -> DataFrame:
        cut = F.array(*[F.substring("fingerprint", 1 + digits * i, digits) for i in range(blocks)])
        return (df.where("fingerprint IS NOT NULL").select("fingerprint").distinct()
                .select(F.col("fingerprint").alias(name), F.posexplode(cut).alias("block", "value")))

    pairs = table(queries, "query").join(table(fingerprints, "found"), ["block", "value"])
    distance = sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(_numbers(F.col("query")), _numbers(F.col("found")))),
                   F.lit(0))
    earlier = F.exists(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda i: (i < F.col("block")) & (
        F.substr("query", i * digits + 1, F.lit(digits)) == F.substr("found", i * digits + 1, F.lit(digits))))
    return (pairs.withColumn("distance", distance).where(F.col("distance") <= radius).where(~earlier)
            .select("query", F.col("found").alias("fingerprint"), "distance"))


def _words(column: pa.Array) -> np.ndarray:
    """Fingerprints in hexadecimal digits as rows of 64-bit numbers."""
    return np.frombuffer(bytes.fromhex("".join(column.to_pylist())), np.uint64).reshape(-1, BITS // 64)


def _count_within(asked: np.ndarray, others: np.ndarray, copies: np.ndarray, radius: int) -> np.ndarray:
    """For each row of ``asked`` the sum of ``copies`` of the rows of ``others`` within ``radius`` differing bits."""
    found = np.zeros(len(asked), np.int64)
    half = BITS // 128
    for i in range(0, len(asked), 1024):
        some = asked[i:i + 1024]
        for j in range(0, len(others), 512):
            near = others[j:j + 512]
            bits = sum(np.bitwise_count(some[:, None, k] ^ near[None, :, k]) for k in range(half))
            a, b = np.nonzero(bits <= radius)
            rest = np.bitwise_count(some[a, half:] ^ near[b, half:]).sum(axis=1, dtype=np.int64)
            close = bits[a, b] + rest <= radius
            found[i:i + 1024] += np.bincount(a[close], copies[j:j + 512][b[close]], len(some)).astype(np.int64)
    return found


def count_similar(queries: DataFrame, fingerprints: DataFrame, radius: int = SIMILAR_BITS) -> DataFrame:
    """How many rows of ``fingerprints`` lie within ``radius`` differing bits of each distinct one of ``queries``.

    Both inputs have a column ``fingerprint``; NULL ones are ignored.  Returns ``fingerprint`` and ``found``, without
    those that have no row near them.  Every query is compared with every distinct fingerprint.
    """
    spark = fingerprints.sparkSession
    asked = queries.where("fingerprint IS NOT NULL").select("fingerprint").distinct()
    copies = (fingerprints.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(F.count("*").alias("copies"))
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    passes = max(1, -(-asked.count() // ASKED))

    def one_pass(k: int) -> DataFrame:
        names = asked.where(F.pmod(F.xxhash64("fingerprint"), F.lit(passes)) == k).toPandas()["fingerprint"]
        shared = spark.sparkContext.broadcast(_words(pa.array(names, pa.string())))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(len(shared.value), np.int64)
            for batch in batches:
                found += _count_within(shared.value, _words(batch["fingerprint"]), batch["copies"].to_numpy(), radius)
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"fingerprint": pa.array([shared.value[i].tobytes().hex() for i in at],
                                                                      pa.string()), "found": found[at]})

        return copies.mapInArrow(compare, "fingerprint string, found long")

    return reduce(DataFrame.union, map(one_pass, range(passes))).groupBy("fingerprint").agg(F.sum("found").alias("found"))


def document_fingerprints(spark: SparkSession, location: str, query_step: int = 50) -> DataFrame:
    """Fingerprints of all documents; ``n_near`` counts, for documents whose id is divisible by ``query_step``,
    the other documents that are similar."""
    prints = stored(fingerprint_documents(read_documents(spark, location)), "fingerprints")
    asked = F.col("doc_id") % query_step == 0
    near = count_similar(prints.where(asked), prints)
    return (prints.join(near, "fingerprint", "left")
            .select(*prints.columns, F.when(asked, F.col("found") - 1).alias("n_near")))
