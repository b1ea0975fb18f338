"""A Merkle tree over a corpus, with a proof for every document.

Each document is a leaf.  A level of the tree is kept as text: a block of 256 neighbouring nodes holds their digests end to
end in one hexadecimal string, so a parent is the hash of a substring of fixed width, and a node's siblings are the two
substrings beside its own.  The blocks' top digests are the nodes of the next tree, until one is left.  Every source has a
tree of its own, and the sources' roots are the leaves of the last one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from perkline.llm.storage import stored

RUN = 16
BLOCK = RUN * RUN
#: Characters of one digest.
WIDTH = 64
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_NO_PATH = "CAST(array() AS ARRAY<STRUCT<left: STRING, right: STRING>>)"


def _field(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows read alike; ``-`` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(**changed: Column) -> Column:
    """The digest of a document's columns, some of them replaced."""
    return F.sha2(F.concat(*[_field(changed.get(c, F.col(c))) for c in LEAF_COLUMNS]), 256)


def _numbered(rows: DataFrame, group: str, *order: str) -> tuple[DataFrame, int]:
    """``rows`` with the ``place`` of each in its group, from 0, and the ``size`` of the group; and the largest size.

    Rows are sorted over the whole cluster, groups end to end.  Only counts per group and partition are added up, so a
    group may fill any number of partitions.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(rows.repartitionByRange(n, group, *order).sortWithinPartitions(group, *order)
                    .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), "placed")
    counts = placed.groupBy(group, "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    shift = stored(counts.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")),
                   "shifts")
    rows = placed.join(shift, [group, "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")
    return rows, shift.agg(F.max("size")).first()[0] or 1


def _parents(level: Column) -> Column:
    """The level above a level of one block."""
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (RUN * WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda r: F.sha2(F.substring(level, r * (RUN * WIDTH) + 1, F.lit(RUN * WIDTH)), 256)),
                        "").cast("binary")


def _siblings(level: Column, at: Column) -> Column:
    """What stands before and after a node in its run."""
    start = (at - at % RUN) * WIDTH + 1
    return F.struct(F.substring(level, start, at % RUN * WIDTH).cast("string").alias("left"),
                    F.substring(level, (at + 1) * WIDTH + 1, (RUN - 1 - at % RUN) * WIDTH).cast("string").alias("right"))


def _climb(nodes: DataFrame, largest: int, summit: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (group, size, place, digest and others) with the ``path`` of siblings up to the root.

    ``largest`` is the size of the largest group.  ``summit`` adds ``path`` and further columns to the groups' top digests
    (group, digest), one row each.
    """
    others = [c for c in nodes.columns if c not in ("group", "size", "place")]
    block = F.floor(F.col("place") / BLOCK)
    blocks = nodes.groupBy("group", "size", block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", *others))).alias("members"))
    level = F.array_join(F.transform("members", lambda m: m["digest"]), "").cast("binary")
    blocks = blocks.withColumn("nodes", level)
    blocks = blocks.withColumn("runs", F.when(F.col("size") > 1, _parents(F.col("nodes"))).otherwise(F.col("nodes")))
    top = F.when(F.col("size") > RUN, F.sha2("runs", 256)).otherwise(F.col("runs").cast("string"))
    blocks = stored(blocks.withColumn("top", top), "blocks")
    if largest > BLOCK:
        tops = blocks.select("group", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"),
                             F.col("top").alias("digest"))
        above = _climb(tops, -(-largest // BLOCK), summit).withColumnRenamed("place", "block").drop("size", "digest")
        blocks = blocks.join(above, ["group", "block"])
    else:
        blocks = blocks.join(summit(blocks.select("group", F.col("top").alias("digest"))).drop("digest"), "group")
    kept = [c for c in blocks.columns if c not in ("block", "members", "nodes", "runs", "top", "path")]
    rows = blocks.select(*kept, "nodes", "runs", "path", F.explode("members").alias("member"))
    at = (F.col("member.place") % BLOCK).cast("int")
    first, second = _siblings(F.col("nodes"), at), _siblings(F.col("runs"), F.floor(at / RUN).cast("int"))
    own = F.when(F.col("size") > RUN, F.array(first, second)).when(F.col("size") > 1, F.array(first)).otherwise(F.expr(_NO_PATH))
    return rows.select(*kept, "member.*", F.concat(own, "path").alias("path"))


def proofs(docs: DataFrame) -> DataFrame:
    """The leaf, its source's root, the corpus's root and the siblings on the way there, for every document.

    Takes ``doc_id, source, lang, n_chars, text`` and returns one row per row: ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``path`` (an array of the siblings ``left`` and ``right`` on each level, upwards) and ``received``: the leaf with the text
    in the column ``received`` instead, where there is one.  Leaves ascend by id within their source, those without an id
    first; rows that share an id ascend by their digest.  Documents without a source form the first tree.  A NULL differs
    from an empty text.  Other columns are ignored.
    """
    got = leaf(text=F.col("received")) if "received" in docs.columns else F.lit(None).cast("string")
    # The group's name sorts like the sources, with NULL before the empty name.
    group = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))
    leaves = stored(docs.select(group.alias("group"), "doc_id", leaf().alias("digest"), got.alias("received")), "leaves")

    def corpus(tops: DataFrame) -> DataFrame:
        sources, largest = _numbered(tops.select(F.lit("").alias("group"), F.col("group").alias("name"), "digest"), "group", "name")
        found = _climb(sources, largest, lambda top: top.select(
            "group", "digest", F.col("digest").alias("root"), F.expr(_NO_PATH).alias("path")))
        return found.select(F.col("name").alias("group"), "digest", F.col("digest").alias("subroot"), "root", "path")

    return _climb(*_numbered(leaves, "group", "doc_id", "digest"), corpus).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", "received")


def verify(docs: DataFrame) -> DataFrame:
    """Check texts that a reader has received against the tree of the corpus.

    Takes the columns of ``proofs`` with ``received``.  Returns ``doc_id, leaf, subroot, root``, the digest of all siblings
    (``proof_sha256``), the root that follows from the received text (``folded_root``) and whether both roots agree
    (``verified``).
    """
    rows = proofs(docs)
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("path", F.col("received"), lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))
    return (rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
