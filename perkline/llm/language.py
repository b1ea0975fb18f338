"""Language identification by character language models.

One interpolated Kneser-Ney model of four-character sequences per language, over letters and single gaps.  The models
are kept as sorted arrays of hashed sequences, one row of log probabilities with a column per language.  A text gets the
language whose model needs the fewest bits per character.  Texts whose bits per character lie far above those of
held-back training text of like length, and nearer to those of random letters, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.storage import read_documents
from perkline.llm.words import pieces

ORDER = 4
#: Expected number of training documents per language; another tenth of them calibrates the rejection.
SAMPLE_DOCS = 1500
#: How many standard deviations above the mean of known text a text's bits per character may lie.
TOLERANCE = 6.0
UNKNOWN = "und"
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_WIDTH = np.uint64(16)


def _letters() -> np.ndarray:
    """Each character below 65536 to itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(65536)], np.uint64)


_LETTER = _letters()


def sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every character of the texts with the three before it, packed into 64 bits (the character lowest), and where
    each text's begin.  Texts are in lower case, runs of other characters than letters are one gap, and a text starts
    after gaps."""
    low = [(t or "").lower() for t in texts]
    chars = np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _LETTER[np.minimum(chars, 65535)]
    high = np.flatnonzero(chars > 65535)
    if len(high):
        # All letters up there count as one.
        distinct, at = np.unique(chars[high], return_inverse=True)
        symbols[high] = np.array([65535 if chr(c).isalpha() else 0 for c in distinct], np.uint64)[at]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in low], dtype=np.int64)])
    keep = symbols > 0
    keep[1:] |= symbols[:-1] > 0
    keep[starts[:-1][starts[:-1] < len(keep)]] = True
    symbols, starts = symbols[keep], np.concatenate([[0], np.cumsum(keep)])[starts]
    packed = symbols.copy()
    for back in range(1, ORDER):
        before = np.zeros_like(symbols)
        before[back:] = symbols[:-back]
        edge = (starts[:-1, None] + np.arange(back)).ravel()
        edge = edge[edge < np.repeat(starts[1:], back)]
        before[edge] = 0
        packed |= before << np.uint64(16 * back)
    return packed, starts


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), bool)


@dataclass
class _Level:
    """Sequences of one length: hashes and log probabilities; contexts: hashes and log weights of the shorter model."""

    keys: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


class KneserNey:
    """Character models of several languages, built from the counts of their sequences."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.levels: list[_Level] = []
        state = {lang: np.sort(np.unique(counts[lang][0])) for lang in self.languages}
        raw = {lang: counts[lang] for lang in self.languages}
        tables = {lang: self._tables(*raw[lang]) for lang in self.languages}
        alphabet = len(np.unique(np.concatenate([k & np.uint64(0xFFFF) for k in state.values()]))) if state else 1
        for n in range(1, ORDER + 1):
            keys = np.unique(np.concatenate([tables[lang][n][0] for lang in self.languages]))
            contexts = np.unique(keys >> _WIDTH)
            logs = np.stack([np.log2(self._chance(tables[lang], n, keys, alphabet)) for lang in self.languages], axis=1)
            weights = np.stack([np.log2(self._shorter(tables[lang][n], contexts)[0]) for lang in self.languages], axis=1)
            self.levels.append(_Level(*self._hashed(keys, logs), *self._hashed(contexts, weights)))
        self.floor = -np.log2(alphabet + 1)

    @staticmethod
    def _hashed(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys * _SPREAD)
        return (keys * _SPREAD)[order], rows[order].astype(np.float32)

    @staticmethod
    def _tables(keys: np.ndarray, counts: np.ndarray) -> dict[int, tuple]:
        """For each length: sequences, counts, discount, contexts, their totals and numbers of sequences.

        Below the full length a sequence counts once for each character seen before it.
        """
        out = {}
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.float64)
        for n in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, at = np.unique(keys >> _WIDTH, return_inverse=True)
            out[n] = (keys, counts, discount, contexts, np.bincount(at, counts), np.bincount(at))
            keys, counts = np.unique(keys & np.uint64((1 << 16 * (n - 1)) - 1), return_counts=True)
            counts = counts.astype(np.float64)
        return out

    @staticmethod
    def _shorter(table: tuple, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weight of the shorter model after each context, and the context's total (0: never seen)."""
        at, seen = _find(table[3], contexts)
        total = np.where(seen, table[4][at], 0.0)
        return np.where(seen, table[2] * table[5][at] / np.maximum(total, 1), 1.0), total

    def _chance(self, tables: dict[int, tuple], n: int, keys: np.ndarray, alphabet: int) -> np.ndarray:
        if n == 0:
            return np.full(len(keys), 1 / (alphabet + 1))
        lower = self._chance(tables, n - 1, keys & np.uint64((1 << 16 * (n - 1)) - 1), alphabet)
        weight, total = self._shorter(tables[n], keys >> _WIDTH)
        at, seen = _find(tables[n][0], keys)
        count = np.where(seen, np.maximum(tables[n][1][at] - tables[n][2], 0), 0.0)
        return count / np.maximum(total, 1) + weight * lower

    def bits(self, packed: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bits per character of each text in each language; 0 for texts without characters."""
        logs = np.zeros((len(packed), len(self.languages)), np.float32)
        left = np.arange(len(packed))
        for n in range(ORDER, 0, -1):
            level, keys = self.levels[n - 1], packed[left] & np.uint64((1 << 16 * n) - 1)
            at, found = _find(level.keys, keys * _SPREAD)
            logs[left[found]] += level.logs[at[found]]
            left, keys = left[~found], keys[~found]
            if not len(left):
                break
            at, found = _find(level.contexts, (keys >> _WIDTH) * _SPREAD)
            logs[left[found]] += level.weights[at[found]]
        logs[left] += self.floor
        counts = np.diff(starts)
        out = np.zeros((len(counts), len(self.languages)))
        full = np.flatnonzero(counts)
        if len(full):
            out[full] = -np.add.reduceat(logs, starts[full], axis=0, dtype=np.float64) / counts[full, None]
        return out


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of the id as text; no model sees them."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


@dataclass
class LanguageModel:
    scorer: KneserNey | None
    limits: np.ndarray


def sampled_share(n: int, per_language: int) -> int:
    """The hashes of 63 bits below which a document is drawn, so that ``n`` documents give about ``per_language``."""
    return min(int(1.1 * per_language / n * 2 ** 63), 2 ** 63 - 1)


def train(docs: DataFrame, per_language: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit the models on a sample of the documents that have a language and are not held out.

    About ``per_language`` documents of each language are drawn by a hash of their id (all, where there are
    fewer), so the model's size does not depend on the corpus.
    """
    known = docs.where("lang IS NOT NULL").where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False)))
    totals = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel(None, np.zeros(0))
    share = F.create_map(*[x for lang, n in totals.items()
                           for x in (F.lit(lang), F.lit(sampled_share(n, per_language)).cast("long"))])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(7)), 1)
    sample = known.where(draw < share[F.col("lang")]).select("lang", "text", (draw % 11 == 0).alias("check"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end in pieces(batch["text"]):
                frame = batch.slice(row, end - row).to_pandas()
                for lang, some in frame.groupby("lang"):
                    keys, counts = np.unique(sequences(some["text"].tolist())[0], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(keys), "key": keys.view(np.int64),
                                                      "n": counts})

    counted = (sample.where("NOT check").mapInArrow(count, "lang string, key long, n long")
               .groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas())
    if counted.empty:
        return LanguageModel(None, np.zeros(0))
    scorer = KneserNey({lang: (g["key"].to_numpy(np.int64).view(np.uint64), g["n"].to_numpy())
                        for lang, g in counted.groupby("lang")})
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t for t in batch["text"].to_pylist() if t]
            for band in range(_BANDS):
                cut = [t[:2 << band] for t in texts if len(t) >= 1 << band]
                packed, starts = sequences(cut)
                bits = shared.value.bits(packed, starts).min(axis=1)[np.diff(starts) > 0]
                yield pa.RecordBatch.from_pydict({"band": np.full(len(bits), band), "bits": bits})

    seen = (sample.where("check").mapInArrow(measure, "band long, bits double").groupBy("band")
            .agg(F.avg("bits").alias("usual"), F.coalesce(F.stddev("bits"), F.lit(0.0)).alias("spread")).toPandas())
    if seen.empty:
        return LanguageModel(scorer, np.full(_BANDS, np.inf))
    measured = np.maximum(seen["usual"] + TOLERANCE * seen["spread"], (seen["usual"] - scorer.floor) / 2).to_numpy()
    # Lengths that no such text has take the limit of the nearest length measured.
    nearest = np.abs(np.arange(_BANDS)[:, None] - seen["band"].to_numpy()).argmin(axis=1)
    limits = measured[nearest]
    return LanguageModel(scorer, np.maximum.accumulate(limits[::-1])[::-1])


#: Text lengths are told apart by powers of two up to this one when rejecting.
_BANDS = 12
LANGUAGE_SCHEMA = "lang_pred string, score double, rejected boolean"


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to the documents, from their whole ``text`` alone.

    ``score`` (0 to 1) weighs the languages by their bits per character.  A text that is NULL or has no letter is
    ``und`` with score 0 and rejected; so is every text when there was nothing to learn from.  Other columns pass
    through, but for those with the names of the new ones, which are replaced.
    """
    rest = docs.drop("lang_pred", "score", "rejected")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema) + ", " + LANGUAGE_SCHEMA
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end in pieces(batch["text"]):
                some = batch.slice(row, end - row)
                found = _predict(some["text"].to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([*some.columns, *(pa.array(found[c]) for c in found)],
                                                 [*some.schema.names, *found])

    return rest.mapInArrow(predict, schema)


def _predict(texts: list[str | None], model: LanguageModel) -> pd.DataFrame:
    packed, starts = sequences(texts)
    letters = np.concatenate([[0], np.cumsum((packed & np.uint64(0xFFFF)) > 0)])[starts]
    legible = np.diff(letters) > 0
    if model.scorer is None or not len(texts):
        return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "rejected": True})
    bits, length = model.scorer.bits(packed, starts), np.diff(starts)
    best = bits.argmin(axis=1)
    least = bits[np.arange(len(texts)), best]
    score = 1 / np.exp2((least[:, None] - bits) * np.sqrt(length)[:, None]).sum(axis=1)
    band = np.minimum(np.log2(np.maximum([len(t or "") for t in texts], 1)).astype(int), _BANDS - 1)
    names = np.array([*model.scorer.languages, UNKNOWN], object)
    return pd.DataFrame({"lang_pred": names[np.where(legible, best, -1)], "score": np.where(legible, score, 0.0),
                         "rejected": ~legible | (least > model.limits[band])})


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The predicted language of every document, and whether the document was kept out of the training."""
    docs = read_documents(spark, location)
    return identify(docs.select("doc_id", "text"), train(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
