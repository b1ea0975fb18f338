"""Removal of passages that an earlier text already has, exact to the byte.

Every string of 100 bytes that starts anywhere earlier in the corpus is removed.  Sorting the suffixes of the whole corpus
would answer it, but only strings that share their anchor can be equal: the anchor is the run of 32 bytes with the least
hash among those that a string contains.  Strings that follow each other mostly share their anchor and form a segment, so

1. every text is cut into segments, and those meet by anchor;
2. segments that are equal as a whole are settled at once, the first stays;
3. different segments with one anchor are sorted by the column-wise construction of a suffix order for many texts: all
   grow by one byte each round, from the right, and the order and the common prefixes of their suffixes are updated by
   sequential passes over them.  Neighbours with 100 common bytes are equal strings;
4. an anchor with too many different segments for one task has its strings compared one by one, by digest.

No step holds a group in memory that grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.storage import read_documents, stored
from perkline.llm.words import column_bytes, mix, pieces, powers

LENGTH = 100
ANCHOR = 32
#: Strings with one anchor start at so many places before it at most.
REACH = LENGTH - ANCHOR + 1
#: Most different segments of one anchor that are sorted together, and most segments in one go.
CROWD, TOGETHER = 20_000, 40_000

_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
_VALUES = mix(np.arange(256, dtype=np.uint64), 11)
_LOW = np.uint64(0xFFFFFFFF)

#: ``first`` is the segment's first string, ``before`` how far that lies before the anchor, ``strings`` their number.
SEGMENTS = "anchor long, content long, doc_id long, first long, before int, strings int"
SPANS = "doc_id long, begin long, end long"


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=total[1:])
    return total, powers(_INVERSE, len(data) + 1)


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, text, first string's place, its distance before the anchor, and number of strings."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    total, inverse = _sums(data)
    runs = len(data) - ANCHOR + 1
    grams = mix((total[ANCHOR:] - total[:runs]) * inverse[:runs])
    least = (grams & ~_LOW) | np.arange(runs, dtype=np.uint64)
    width = 1
    while 2 * width <= REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[REACH - width:REACH - width + n])
    anchor = (least & _LOW).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    valid = text[:n] == text[LENGTH - 1:]
    new = valid.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~valid[:-1]
    last = valid.copy()
    last[:-1] &= (anchor[1:] != anchor[:-1]) | ~valid[1:]
    first, final = np.flatnonzero(new), np.flatnonzero(last)
    content = mix((total[final + LENGTH] - total[first]) * inverse[first], 5)
    owner, at = text[first], anchor[first]
    return grams[at].view(np.int64), content.view(np.int64), owner, first - offsets[owner], at - first, final - first + 1


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All segments; of equal ones in a piece only the first keeps its anchor, the others are known repeats.

    Those get ``strings`` below 0 and a scattered ``anchor``, so a passage in every text does not crowd one task.
    """
    for batch in batches:
        for row, end in pieces(batch["text"]):
            some = batch.slice(row, end - row)
            anchor, content, owner, first, before, strings = segments(*column_bytes(some["text"]))
            ids = some["doc_id"].to_numpy()[owner]
            order = np.lexsort((first, ids, content, anchor))
            anchor, content, ids, first, before, strings = (
                x[order] for x in (anchor, content, ids, first, before, strings))
            leader = np.ones(len(order), bool)
            leader[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
            head = np.maximum.accumulate(np.where(leader, np.arange(len(order)), 0))
            repeat = (ids != ids[head]) | (first != first[head])
            spread = mix(ids.astype(np.uint64) + first.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "anchor": np.where(repeat, spread, anchor), "content": content, "doc_id": ids, "first": first,
                "before": before.astype(np.int32), "strings": np.where(repeat, -strings, strings).astype(np.int32)})


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From segments in order of anchor, content and place: repeats (``strings`` below 0) and, of anchors with different
    contents, the first segment of each content."""
    held: pa.RecordBatch | None = None
    told = False
    for batch in batches:
        known = pc.less(batch["strings"], 0)
        if pc.any(known).as_py():
            yield batch.filter(known)
            batch = batch.filter(pc.invert(known))
        if not len(batch):
            continue
        carried = held is not None
        rows = pa.concat_batches([held, batch]) if carried else batch
        anchor, content, ids, first = (rows[c].to_numpy() for c in ("anchor", "content", "doc_id", "first"))
        strings = rows["strings"].to_numpy()
        new_anchor, leader = np.ones(len(rows), bool), np.ones(len(rows), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        leader[1:] = new_anchor[1:] | (content[1:] != content[:-1])
        head = np.maximum.accumulate(np.where(leader, np.arange(len(rows)), 0))
        repeat = (ids != ids[head]) | (first != first[head])
        group = np.cumsum(new_anchor) - 1
        mixed = leader & (np.bincount(group, leader)[group] > 1)
        last = head[-1]
        was_told, told = told, bool(mixed[last]) or (last == 0 and carried and told)
        if carried and was_told:
            mixed[0] = False
            if group[last] == 0 and last:
                told = True
            mixed |= leader & (group == 0) & (np.arange(len(rows)) > 0)
        out = np.flatnonzero(repeat | mixed)
        if len(out):
            found = rows.take(pa.array(out))
            signed = np.where(repeat[out], -strings[out], strings[out]).astype(np.int32)
            yield found.set_column(5, "strings", pa.array(signed))
        held = rows.slice(int(last), 1)


def equal_strings(columns: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which strings of ``LENGTH`` bytes equal one of an earlier row at the same column.

    ``columns`` holds one text per row, aligned at the anchor; ``valid`` says at which columns a row has a string.  The
    suffixes of all rows are kept in order while they grow by one column each round, from the right: a stable pass by the
    new byte orders them, and the common prefix of new neighbours is one more than the least between them before.
    """
    n, width = columns.shape
    order, common = np.arange(n), np.full(n, 0, np.int32)
    repeated = np.zeros(valid.shape, bool)
    by_column = np.ascontiguousarray(columns.T)
    for c in range(width - 1, -1, -1):
        symbols = by_column[c][order]
        pass_order = np.argsort(symbols, kind="stable")
        grown = np.zeros(n, np.int32)
        sizes = np.bincount(symbols, minlength=256)
        begin = 0
        for size in sizes[sizes > 0]:
            at = pass_order[begin:begin + size]
            if size > 1:
                grown[begin + 1:begin + size] = 1 + np.minimum.reduceat(common, at + 1 if at[-1] + 1 < n else
                                                                       np.append(at[:-1] + 1, n - 1))[:size - 1]
            begin += size
        order, common = order[pass_order], np.minimum(grown, LENGTH)
        if c < valid.shape[1]:
            runs = np.flatnonzero(common < LENGTH)
            rows = np.where(valid[order, c], order, n)
            first = np.repeat(np.minimum.reduceat(rows, runs), np.diff(np.append(runs, n)))
            repeated[order, c] = (rows < n) & (rows != first)
    return repeated


def _sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among segments that come in order of anchor and place, whole anchors at a time."""
    held: list[pa.RecordBatch] = []

    def spans(rows: pa.RecordBatch) -> pa.RecordBatch:
        before, strings = rows["before"].to_numpy(), rows["strings"].to_numpy()
        data, offsets = column_bytes(rows["text"])
        begin = REACH - 1 - before
        columns = np.zeros((len(rows), REACH - 1 + LENGTH), np.uint8)
        sizes = np.diff(offsets)
        owner = np.repeat(np.arange(len(rows)), sizes)
        columns[owner, np.arange(len(data)) - offsets[owner] + begin[owner]] = data
        at = np.arange(REACH)[None, :]
        repeated = equal_strings(columns, (at >= begin[:, None]) & (at < (begin + strings)[:, None]))
        edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, low = np.nonzero(edges == 1)
        high = np.nonzero(edges == -1)[1]
        place = rows["first"].to_numpy()[row] - begin[row]
        return pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"].to_numpy()[row], "begin": place + low,
                                           "end": place + high - 1 + LENGTH})

    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(map(len, held)) >= TOGETHER:
            rows = pa.concat_batches(held)
            anchors = rows["anchor"].to_numpy()
            cut = int(np.argmax(anchors == anchors[-1]))
            if cut:
                yield spans(rows.slice(0, cut))
            held = [rows.slice(cut)]
    if held:
        yield spans(pa.concat_batches(held))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text's listed segments."""
    for batch in batches:
        for row, end in pieces(batch["text"]):
            some = batch.slice(row, end - row)
            data, offsets = column_bytes(some["text"])
            lists = some["segments"]
            flat = lists.flatten()
            owner = np.repeat(np.arange(len(some)), np.diff(np.asarray(lists.offsets)))
            first, strings = flat.field("first").to_numpy(), flat.field("strings").to_numpy()
            begin = offsets[owner] + first
            yield pa.RecordBatch.from_pydict({
                "anchor": flat.field("anchor"), "doc_id": some["doc_id"].take(pa.array(owner)), "first": flat.field("first"),
                "before": flat.field("before"), "strings": flat.field("strings"),
                "text": pa.array([data[b:b + s + LENGTH - 1].tobytes() for b, s in zip(begin, strings)], pa.binary())})


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two digests of every string of the segments."""
    for batch in batches:
        for row in range(0, len(batch), 5000):
            some = batch.slice(row, 5000)
            data, offsets = column_bytes(some["text"])
            strings = some["strings"].to_numpy()
            owner = np.repeat(np.arange(len(some)), strings)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
            total, inverse = _sums(data)
            at = offsets[owner] + step
            digest = (total[at + LENGTH] - total[at]) * inverse[at]
            yield pa.RecordBatch.from_pydict({
                "a": mix(digest, 1).view(np.int64), "doc_id": some["doc_id"].to_numpy()[owner],
                "begin": some["first"].to_numpy()[owner] + step})


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte ranges (``doc_id``, ``begin``, ``end``) of strings that start earlier too; they may overlap."""
    found = texts.mapInArrow(_segment_rows, SEGMENTS)
    settled = stored(found.repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "first")
                     .mapInArrow(_settle, SEGMENTS), "segments")
    whole = settled.where("strings < 0").select("doc_id", F.col("first").alias("begin"),
                                                (F.col("first") - F.col("strings") + LENGTH - 1).alias("end"))
    mixed = settled.where("strings > 0").drop("content")
    listed = mixed.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "before", "strings")).alias("segments"))
    cut = stored(texts.join(listed, "doc_id").select("doc_id", "text", "segments").mapInArrow(
        _cut_out, "anchor long, doc_id long, first long, before int, strings int, text binary"), "mixed-segments")
    crowded = stored(cut.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"), "crowded")
    few = (cut.join(crowded, "anchor", "left_anti").repartition("anchor")
           .sortWithinPartitions("anchor", "doc_id", "first").mapInArrow(_sorted_groups, SPANS))
    strings = cut.join(crowded, "anchor", "left_semi").mapInArrow(_string_rows, "a long, doc_id long, begin long")
    firsts = strings.groupBy("a").agg(F.min(F.struct("doc_id", "begin")).alias("least"))
    many = (strings.join(firsts, "a").where(F.struct("doc_id", "begin") != F.col("least"))
            .select("doc_id", "begin", (F.col("begin") + LENGTH).alias("end")))
    return whole.union(few).union(many)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"], batch["spans"]):
            data = (text.as_py() or "").encode()
            if spans.as_py():
                begin, end = (spans.values.field(c).to_numpy() for c in ("begin", "end"))
                depth = np.cumsum(np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))
                gone = depth[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((doc_id, kept, len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
            else:
                rows.append((doc_id, data, len(data), 0, 0))
        if rows:
            types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of strings of 100 bytes that also start earlier in the corpus.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Earlier is a smaller id, or the same document and an
    earlier start.  Returns ``doc_id``, ``kept`` (the remaining bytes; a cut may fall inside a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed runs).  NULL counts as empty.  Rows without an id are neither searched nor cut.
    Rows that repeat id and text are treated alike; if texts differ under one id, only the first in text order is searched
    and cut, and the others stay whole.
    """
    docs = docs.select("doc_id", "text")
    valid = docs.where("doc_id IS NOT NULL")
    twice = valid.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    if twice.isEmpty():
        return _without(docs, valid, "doc_id")
    firsts = valid.join(twice, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
    searched = valid.join(twice, "doc_id", "left_anti").union(firsts)
    listed = searched.select(F.col("doc_id").alias("listed_id"), F.col("text").alias("listed_text"))
    equal = F.col("doc_id").eqNullSafe(F.col("listed_id")) & F.col("text").eqNullSafe(F.col("listed_text"))
    same, rest = docs.join(listed, equal, "left_semi"), docs.join(listed, equal, "left_anti")
    return _without(same, searched, "doc_id").union(_without(rest, searched, None))


def _without(rows: DataFrame, searched: DataFrame, key: str | None) -> DataFrame:
    """``rows`` without the repeats found in ``searched``; whole if there is no key to join them by."""
    if key is None:
        rows = rows.withColumn("spans", F.lit(None).cast("array<struct<begin: long, end: long>>"))
    else:
        spans = repeated_spans(searched).groupBy(key).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
        rows = rows.join(spans, key, "left")
    return rows.select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document repeats earlier text, with a checksum of what remains."""
    return remove_repeats(read_documents(spark, location)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
