"""Spelling variants of a corpus's words, by a walk over a trie.

The trie is a table of nodes, each a beginning that two or more words share, with its next letters.  All words walk it at
once: a table of states (word, position, node, edits) is joined with the nodes level by level, and each step follows the
word's own letter or spends the one edit allowed.  A state that reaches the end of another word has found a neighbour.

The top of a trie is dense, and an edit there would lead almost everywhere.  So each word also stands in the trie backwards,
starts in the middle, and looks for edits in its second half only: those of the first half are found backwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from perkline.llm.storage import stored
from perkline.llm.words import column_bytes

MIN_LETTERS = 6
MIN_COUNT = 5
#: A form is at least this many times as frequent as its variant.
TIMES = 5
#: Words of more letters, which would need as many steps, meet by what is left of them without one letter.
LONG = 64
WINDOW_BYTES = 4 << 20

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: The first byte of U+00C0 to U+00FF in UTF-8; of no other character.
_ACCENTED = 0xC3


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run of A-Z, a-z and U+00C0 to U+00FF in texts that lie end to end."""
    solid = np.zeros(len(data) + 2, bool)
    inner = solid[1:-1]
    inner[:] = _LETTER[data] | (data == _ACCENTED)
    inner[1:] |= data[:-1] == _ACCENTED
    first, last = inner & ~solid[:-2], inner & ~solid[2:]
    begins = offsets[(offsets > 0) & (offsets < len(data))]
    first[begins], last[begins - 1] = inner[begins], inner[begins - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def windows(data: np.ndarray, offsets: np.ndarray, size: int = WINDOW_BYTES) -> Iterator[tuple[int, int, np.ndarray]]:
    """Parts of about ``size`` bytes that cut no run of letters, with the offsets of the texts that begin in them."""
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data) and (data[end] >= 128 or _LETTER[data[end]]):
            end += 1
        end = min(end, len(data))
        yield start, end, offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, end)] - start
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = column_bytes(batch["text"])
        for start, end, begins in windows(data, offsets):
            part = data[start:end]
            first, last = letter_runs(part, begins)
            accents = np.append(0, np.cumsum(part == _ACCENTED))
            enough = last - first - (accents[last] - accents[first]) >= MIN_LETTERS
            first, last = first[enough], last[enough]
            inside = np.zeros(len(part) + 1, np.int8)
            inside[first] = 1
            inside[last] -= 1
            letters = _LOWER[part[np.cumsum(inside[:-1], dtype=np.int8) > 0]]
            bounds = np.append(0, np.cumsum(last - first)).astype(np.int64)
            found = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
            counts = found.value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])


def frequent_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all words with ``MIN_LETTERS`` letters and ``MIN_COUNT`` occurrences or more."""
    return (docs.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= MIN_COUNT))


def _bit(letter: Column) -> Column:
    """One of 63 bits that stands for a letter; different letters may share one."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 63)


def _trie(spelled: DataFrame) -> DataFrame:
    """Every node below which two or more words end, with its next letters, one row each.

    A letter says how many words go on with it, how often the word that ends with it occurs, which letters follow it, and,
    where only one word goes on, which one.
    """
    depth = F.explode(F.sequence(F.lit(MIN_LETTERS // 2), F.length("spelled")))
    steps = spelled.select("side", "spelled", "n", depth.alias("depth"))
    last = F.when(F.length("spelled") == F.col("depth") + 1, F.col("n"))
    letters = (steps.groupBy(F.concat("side", F.substring("spelled", F.lit(1), F.col("depth"))).alias("node"),
                             F.substring("spelled", F.col("depth") + 1, F.lit(1)).alias("letter"))
               .agg(F.count("*").alias("below"), F.max(last).alias("n"), F.max("spelled").alias("only"), F.max("n").alias("only_n"),
                    F.bit_or(_bit(F.substring("spelled", F.col("depth") + 2, F.lit(1)))).alias("following")))
    words = F.sum("below").over(Window.partitionBy("node"))
    return letters.withColumn("words", words).where("words > 1 AND letter != ''").drop("words")


def _advance(states: DataFrame, trie: DataFrame) -> DataFrame:
    """All states one letter further, with the neighbour that a state has reached as ``near`` and ``near_n``.

    Of edits with the same result only the last is made: no letter is inserted before or removed before an equal one.
    """
    length, pos = F.length("spelled"), F.col("pos")

    def letter_at(place: Column) -> Column:
        return F.substring("spelled", place + 1, F.lit(1))

    here = F.col("letter") == letter_at(pos)
    # How many of the word's letters a step uses up: an insertion none, a match or a replacement one, a deletion two.
    used = F.when(here, F.array(F.lit(1))).when(F.col("letter") == letter_at(pos + 1), F.array(*map(F.lit, (0, 1, 2)))).when(
        pos < length, F.array(*map(F.lit, (0, 1)))).otherwise(F.array(F.lit(0)))
    moved = (states.join(trie, "node").where((F.col("edits") == 0) | here)
             .select("side", "spelled", F.concat("node", "letter").alias("node"), "below", "n", "only", "only_n", "following", "pos",
                     F.when(here, F.col("edits")).otherwise(1).alias("edits"), F.explode(used).alias("used"))
             .withColumn("pos", pos + F.col("used")))
    edited, alone = F.col("edits") == 1, F.col("below") == 1
    same_end = F.substring("spelled", pos + 1, length) == F.substring("only", F.length("node"), F.length("only"))
    at_end = pos == length - F.when(edited, 0).otherwise(1)
    name = F.substring("node", F.lit(2), F.length("node"))
    near = F.when(edited & alone, F.when(same_end, F.col("only"))).when(at_end & F.col("n").isNotNull(), name)
    goes_on = F.col("following").bitwiseAND(_bit(letter_at(pos))) != 0
    going = ~alone & (~edited | (pos < length) & goes_on)
    return (moved.select("side", "spelled", "pos", "node", "edits", near.alias("near"),
                         F.when(alone, F.col("only_n")).otherwise(F.col("n")).alias("near_n"), going.alias("going"))
            .where(F.col("going") | F.col("near").isNotNull()))


def _forward(word: str) -> Column:
    """A word as it is written, whichever way it stands in the trie."""
    return F.when(F.col("side") == ">", F.col(word)).otherwise(F.reverse(word)).alias(word)


def _near_long_words(words: DataFrame) -> DataFrame:
    """Neighbours among words of ``LONG`` or more letters: both are the same without one letter, or one is the other so."""
    less = F.transform(F.sequence(F.lit(0), F.length("word")), lambda i: F.xxhash64(F.concat(
        F.substring("word", F.lit(1), i), F.substring("word", i + 2, F.length("word")))))
    cut = words.where(F.length("word") >= LONG).select("word", "n", F.explode(F.array_distinct(less)).alias("less"))
    other = cut.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "less")
    return cut.join(other, "less").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``word`` and ``near`` that differ by one letter inserted, deleted or replaced, with ``near_n``.

    Takes ``word`` and ``n``, each word once and of ``MIN_LETTERS`` letters or more.
    """
    sides = F.explode(F.array(F.struct(F.lit(">").alias("side"), F.col("word").alias("spelled")),
                              F.struct(F.lit("<").alias("side"), F.reverse("word").alias("spelled"))))
    spelled = words.where(F.length("word") <= LONG).select("n", sides.alias("s")).select("n", "s.*")
    trie = stored(_trie(spelled), "trie")
    half = F.floor(F.length("spelled") / 2).cast("int")
    states = spelled.select("side", "spelled", half.alias("pos"),
                            F.concat("side", F.substring("spelled", F.lit(1), half)).alias("node"), F.lit(0).alias("edits"))
    pairs = _near_long_words(words)
    while not states.isEmpty():
        moved = stored(_advance(states, trie), "states")
        pairs = pairs.unionByName(moved.where("near IS NOT NULL").select(_forward("spelled").alias("word"), _forward("near"), "near_n"))
        states = moved.where("going").select("side", "spelled", "pos", "node", "edits")
    return pairs.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms, for every word that has a form.

    Each round doubles the steps taken.  Every form is ``TIMES`` as frequent as the word before, so chains are short.
    """
    found = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not found.where("moved").isEmpty():
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stored(found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "roots")
    return found.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word with the frequent word that it is a variant of.

    Takes ``text``; other columns are ignored.  Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF with A-Z
    in lower case, of 6 letters and 5 occurrences or more; repeated rows count each time, NULL and empty texts have none.
    A word's ``form`` is its neighbour (one letter inserted, deleted or replaced) of largest count, ties by the alphabet, if
    that is 5 times the word's own; ``root`` is where the chain of forms ends.  Also returned: ``n``, the number of
    neighbours ``n_near``, and ``form_n``.
    """
    words = stored(frequent_words(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usable = F.col("n") * TIMES <= -F.col("best.less")
    named = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usable, F.col("best.near")).alias("form"),
        F.when(usable, -F.col("best.less")).alias("form_n")), "forms")
    return (named.join(_roots(named.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
