"""Near-duplicate documents by SetSketch.

Each text's set of five-word shingles is summed up in 128 registers.  Every shingle throws one exponentially distributed
number at each register, in rising order and from intervals that do not overlap, so it can stop as soon as no register
can still sink; a register keeps the exponent of the least number.  Equal registers are as frequent as common shingles.
Texts that agree on a whole band of registers meet in a bucket.  The joint likelihood of two sketches sorts out chance
meetings, and full shingle sets confirm what is left.

Buckets are never expanded into pairs.  Each has a leader, the member that meets the most texts, and everything is
compared with the leader first.  Only texts that are not linked to their leader are compared with the leader's other
texts, in blocks, and a block reports no more links than it takes to connect it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.storage import read_documents, stored
from perkline.llm.words import distinct_shingles, mix, pieces

REGISTERS = 128
BAND = 4
#: Base of the registers' exponents, rate of the thrown numbers, largest exponent.
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 1
#: Linked are two sets with LINK_COMMON * intersection >= LINK_ALL * union.
LINK_COMMON, LINK_ALL = 100, 75
#: Standard errors below the threshold at which the likelihood estimate still lets a pair through.
MARGIN = 5.0
BLOCK = 256

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, registers binary"


def sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The registers of each set; zeros for an empty one."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    least = np.full((n, REGISTERS), np.inf)
    place = mix(shingles, 1)
    step = (place >> np.uint64(32)) | np.uint64(1)
    live = np.arange(len(shingles))
    edges = -np.log1p(-np.arange(REGISTERS) / REGISTERS) / RATE
    for j in range(REGISTERS):
        if not len(live):
            break
        chance = (mix(shingles[live], 2 + j) >> np.uint64(11)) * 2.0 ** -53
        thrown = edges[j] - np.log1p(-chance / (REGISTERS - j)) / RATE
        register = (place[live] + step[live] * np.uint64(j)) % np.uint64(REGISTERS)
        np.minimum.at(least.reshape(-1), owner[live] * REGISTERS + register.astype(np.int64), thrown)
        if j + 1 < REGISTERS:
            live = live[(least.max(axis=1) > edges[j + 1])[owner[live]]]
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(1 - np.log(least) / np.log(BASE)), 0, TOP).astype(np.uint16)


def joint_estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of sets with these registers (one pair per row) and sizes.

    With u and v the sizes' shares, a register is larger in the first with probability u - v J, in the second with
    v - u J, and equal with J; the maximum of their likelihood solves a quadratic equation.
    """
    u = size_a / (size_a + size_b)
    v = 1 - u
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - more - less
    linear = u * u * (equal + less) + v * v * (equal + more)
    root = np.sqrt(np.maximum(linear ** 2 - 4 * a.shape[1] * equal * (u * v) ** 2, 0))
    return (linear - root) / (2 * a.shape[1] * u * v)


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end in pieces(batch["text"]):
            some = batch.slice(row, end - row)
            shingles, bounds = distinct_shingles(some["text"])
            digests = []
            for seed in (201, 202):
                total = np.concatenate([[0], np.cumsum(mix(shingles, seed))]).astype(np.uint64)
                digests.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": some["doc_id"], "n_shingles": np.diff(bounds), "set_a": digests[0], "set_b": digests[1],
                "registers": [r.tobytes() for r in sketches(shingles, bounds)]})


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    threshold = LINK_ALL / LINK_COMMON
    least = threshold - MARGIN * np.sqrt(threshold * (1 - threshold) / REGISTERS)
    for batch in batches:
        if len(batch):
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("registers", "leader_registers"))
            sizes = (batch[c].to_numpy().astype(float) for c in ("n_shingles", "leader_shingles"))
            keep = pa.array(joint_estimate(a, b, *sizes) >= least)
            yield batch.select(["leader", "member"]).filter(keep)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the first documents of each block, marked ``asked``, with all that follow them in it."""
    block, asked = None, None
    for batch in batches:
        for row, end in pieces(batch["text"]):
            some = batch.slice(row, end - row)
            keys = some["block"].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(some)]
            for begin, stop in zip(cuts, cuts[1:]):
                rows = some.slice(begin, stop - begin)
                if keys[begin] != block:
                    block, asked = keys[begin], _Asked()
                n = int(np.count_nonzero(rows["asked"].to_numpy(zero_copy_only=False)))
                if n:
                    asked.add(rows.slice(0, n))
                if n < len(rows):
                    yield asked.links(rows.slice(n))


class _Asked:
    """The shingles of a block of documents, to be compared with others."""

    def __init__(self):
        self.ids, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.shingles, self.owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.group: list[int] = []

    def add(self, rows: pa.RecordBatch) -> None:
        shingles, bounds = distinct_shingles(rows["text"])
        owner = np.concatenate([self.owner, np.repeat(np.arange(len(rows)), np.diff(bounds)) + len(self.ids)])
        shingles = np.concatenate([self.shingles, shingles])
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owner = shingles[order], owner[order]
        self.ids = np.concatenate([self.ids, rows["doc_id"].to_numpy()])
        self.sizes = np.concatenate([self.sizes, np.diff(bounds)])
        self.group = list(range(len(self.ids)))

    def _root(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = self.group[self.group[i]]
            i = self.group[i]
        return i

    def links(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Confirmed links, one for each group of asked documents that a row is the first to reach or connect."""
        shingles, bounds = distinct_shingles(rows["text"])
        low, high = np.searchsorted(self.shingles, shingles), np.searchsorted(self.shingles, shingles, side="right")
        hits = np.concatenate([[0], np.cumsum(high - low)])
        common = np.zeros((len(rows), len(self.ids)), np.int64)
        for i in range(len(rows)):
            some = slice(bounds[i], bounds[i + 1])
            n = high[some] - low[some]
            at = np.repeat(low[some] - (hits[some] - hits[bounds[i]]), n) + np.arange(n.sum())
            common[i] = np.bincount(self.owner[at], minlength=len(self.ids))
        ids, out = rows["doc_id"].to_numpy(), []
        total = np.diff(bounds)[:, None] + self.sizes[None, :] - common
        for i, j in zip(*np.nonzero((LINK_COMMON * common >= LINK_ALL * total) & (common > 0))):
            if ids[i] != self.ids[j]:
                if not out or out[-1][2] != i:
                    first = self._root(j)
                elif self._root(j) == first:
                    continue
                else:
                    self.group[self._root(j)] = first
                out.append((ids[i], self.ids[j], i))
        return pa.RecordBatch.from_pydict({"member": np.array([x[0] for x in out], np.int64),
                                           "leader": np.array([x[1] for x in out], np.int64)})


def _compare(asked: DataFrame, others: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between documents with the same ``block``: columns ``member`` and ``leader``."""
    rows = (asked.select("block", "doc_id", F.lit(True).alias("asked"))
            .union(others.select("block", "doc_id", F.lit(False).alias("asked")))
            .join(texts.hint("merge"), "doc_id"))
    return (rows.repartition("block").sortWithinPartitions("block", F.desc("asked"))
            .select("block", "asked", "doc_id", "text").mapInArrow(_confirm, "member long, leader long"))


def _links(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Enough links between different sets to connect all that belong together.

    ``sets`` has one row per distinct set: ``doc_id``, ``n_shingles``, ``registers``.
    """
    width = 2 * BAND
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
                        lambda i: F.xxhash64(i, F.substr("registers", i * width + 1, F.lit(width))))
    met = sets.select("doc_id", F.explode(bands).alias("bucket"))
    sizes = met.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = stored(met.join(sizes, "bucket"), "buckets")
    meetings = met.groupBy("doc_id").agg(F.sum("size").alias("meetings"))
    leaders = (met.join(meetings, "doc_id").groupBy("bucket")
               .agg(F.max(F.struct("meetings", (-F.col("doc_id")).alias("id"))).alias("most"))
               .select("bucket", (-F.col("most.id")).alias("leader")))
    groups = stored(met.join(leaders, "bucket").where("doc_id != leader")
                    .select("leader", F.col("doc_id").alias("member")).distinct(), "groups")

    leading = sets.select(F.col("doc_id").alias("leader"), F.col("n_shingles").alias("leader_shingles"),
                          F.col("registers").alias("leader_registers"))
    likely = (groups.join(sets.withColumnRenamed("doc_id", "member"), "member").join(leading, "leader")
              .mapInArrow(_likely, "leader long, member long"))
    likely = likely.select("leader", F.col("member").alias("doc_id"),
                           F.xxhash64("leader", F.pmod(F.xxhash64("member"), F.lit(64))).alias("block"))
    likely = stored(likely, "likely")
    led = _compare(likely.select("block", F.col("leader").alias("doc_id")).distinct(), likely, texts)
    led = stored(led, "links")

    left = groups.join(led, ["leader", "member"], "left_anti")
    several = groups.groupBy("leader").count().where("count > 1").select("leader")
    counts = left.join(several, "leader").groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    place = F.xxhash64("leader", F.col("place"))
    asked = left.join(counts, "leader").withColumn("place", F.pmod(F.xxhash64("member"), F.col("blocks")))
    others = groups.join(counts, "leader").withColumn("place", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rest = _compare(*(x.select(F.col("member").alias("doc_id"), place.alias("block")) for x in (asked, others)), texts)
    return led.union(rest)


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked document reaches: ``doc_id``, ``component_id``.  Takes ``member``, ``leader``.

    Each round hooks a document's larger neighbours, then itself and its smaller ones, to the smallest; the number of
    rounds grows with the logarithm of the longest chain.
    """
    edges = links.select(F.greatest("member", "leader").alias("u"), F.least("member", "leader").alias("v"))
    edges = stored(edges.where("u != v").distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        edges = stored(edges, "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))
        state = now


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (the document is that one).  Texts that are NULL or have no word have
    no shingles and no links.  Rows with one id count as one document; rows without an id are linked with nothing.
    """
    sketched = stored(docs.select("doc_id", "text").mapInArrow(_sketch_rows, SKETCH_SCHEMA), "sketches")
    digest = ["set_a", "set_b", "n_shingles"]
    firsts = (sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*digest)
              .agg(F.min(F.struct("doc_id", "registers")).alias("first")).select(*digest, "first.*"))
    firsts = stored(firsts, "sets")
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    copies = (sketched.join(firsts.select(*digest, F.col("doc_id").alias("first")), digest)
              .where("doc_id != first").select(F.col("doc_id").alias("member"), F.col("first").alias("leader")))
    found = connected(_links(firsts.select("doc_id", "n_shingles", "registers"), texts).union(copies))
    component = F.coalesce("component_id", "doc_id")
    return (sketched.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def document_groups(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, location))
