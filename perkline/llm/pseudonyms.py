"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, network addresses, dates, mail addresses and access keys are found by pattern and, where
they have one, by their check rule.  Each is read as a number below the count of values of its format and permuted by a
keyed Feistel network, so it stays valid, cannot be read back without the key, and equal values stay equal everywhere.
"""

from __future__ import annotations

import datetime as dt
import hmac
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from perkline.llm.storage import read_documents
from perkline.llm.words import pieces

KEY_SETTING = "perkline.pseudonym.key"
ROUNDS = 8
_FIRST_DAY = dt.date(1900, 1, 1).toordinal()
_DAYS = dt.date(2100, 1, 1).toordinal() - _FIRST_DAY
PSEUDONYM_SCHEMA = "text string, replaced long, kinds array<string>"


def permute(value: int, size: int, key: bytes, label: str) -> int:
    """A keyed permutation of the numbers below ``size``.

    The Feistel network works on the next even number of bits; results outside the range are put through it again.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            digest = hmac.digest(key, f"{label}:{size}:{i}:{right}".encode(), "sha256")
            left, right = right, left ^ int.from_bytes(digest, "big") & mask
        value = left << half | right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that follows these digits in a card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(shape: str, characters: str) -> str:
    """``shape`` with its digits replaced one by one."""
    new = iter(characters)
    return "".join(next(new) if c.isdigit() else c for c in shape)


def _digits(found: str, key: bytes, label: str, fixed: int = 0) -> str:
    """Permute all digits but the first ``fixed``."""
    digits = re.sub(r"\D", "", found)
    n = len(digits) - fixed
    return _refill(found, digits[:fixed] + f"{permute(int(digits[fixed:]), 10 ** n, key, label):0{n}d}")


#: First digits and lengths of card numbers, by issuer.
ISSUERS: tuple[tuple[range, tuple[int, ...]], ...] = (
    (range(4000, 5000), (13, 16, 19)), (range(5100, 5600), (16,)), (range(2221, 2721), (16,)),
    (range(3400, 3500), (15,)), (range(3700, 3800), (15,)), (range(3000, 3060), (14, 16)), (range(3600, 3700), (14, 16)),
    (range(3800, 4000), (14, 16)), (range(3528, 3590), (16, 19)), (range(6011, 6012), (16, 19)), (range(6200, 6300), (16, 19)),
    (range(6440, 6600), (16, 19)))


def _issued(digits: str) -> bool:
    return any(int(digits[:4]) in first and len(digits) in lengths for first, lengths in ISSUERS)


def is_card(found: str) -> bool:
    digits = re.sub(r"\D", "", found)
    return _issued(digits) and luhn_digit(digits[:-1]) == digits[-1]


def card(found: str, key: bytes) -> str | None:
    """Another number that some issuer could have given out."""
    if not is_card(found):
        return None
    digits = re.sub(r"\D", "", found)
    n, body = len(digits) - 1, digits[:-1]
    while True:
        body = f"{permute(int(body), 10 ** n, key, 'card'):0{n}d}"
        if _issued(body + "0"):
            return _refill(found, body + luhn_digit(body))


def phone(found: str, key: bytes) -> str:
    country = len(re.match(r"\+(\d{1,3})", found)[1])
    return _digits(found, key, "phone", country)


def address(found: str, key: bytes) -> str | None:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255:
        return None
    new = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address")
    return ".".join(map(str, new.to_bytes(4, "big")))


def date(found: str, key: bytes) -> str | None:
    a, mark, b, _, c = re.match(r"(\d+)(\D)(\d+)(\D)(\d+)", found).groups()
    try:
        day = dt.date(int(a), int(b), int(c)) if len(a) == 4 else dt.date(int(c), int(b), int(a))
    except ValueError:
        return None
    if not 0 <= day.toordinal() - _FIRST_DAY < _DAYS:
        return None
    new = dt.date.fromordinal(_FIRST_DAY + permute(day.toordinal() - _FIRST_DAY, _DAYS, key, "date"))
    return new.strftime(f"%Y{mark}%m{mark}%d" if len(a) == 4 else f"%d{mark}%m{mark}%Y")


def _characters(found: str, key: bytes, label: str) -> str:
    """Permute letters among letters of their case and digits among digits, all as one number."""
    sets = [s for c in found for s in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in s]
    chars = [c for c in found if c.isascii() and c.isalnum()]
    value, size = 0, 1
    for c, s in zip(chars, sets):
        value, size = value * len(s) + s.index(c), size * len(s)
    value, new = permute(value, size, key, label), []
    for s in reversed(sets):
        value, at = divmod(value, len(s))
        new.append(s[at])
    return "".join(new.pop() if c.isascii() and c.isalnum() else c for c in found)


def mail(found: str, key: bytes) -> str:
    name, _, domain = found.rpartition("@")
    return f"{_characters(name, key, 'mail')}@{domain}"


def access_key(found: str, key: bytes) -> str:
    """Keep what names the kind of key and permute the rest."""
    fixed = re.match(r"(?:AKIA|ASIA|.*?[=:]\s*[\"']?)", found)[0]
    return fixed + _characters(found[len(fixed):], key, "key")


#: Kind, a string that every text with such a value contains (or None: a digit), pattern, replacement.  The first
#: pattern that finds a value decides.
PATTERNS: list[tuple[str, str | None, str, Callable[[str, bytes], str | None]]] = [
    ("mail", "@", r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", mail),
    ("key", "A", r"\bA(?:KI|SI)A[0-9A-Z]{16}\b", access_key),
    ("key", None, r"\b(?i:password|passwd|secret|token|api_?key)\b\s*[=:]\s*[\"']?[A-Za-z0-9_+/-]{8,}", access_key),
    ("phone", "+", r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)", phone),
    ("date", None, r"(?<![\d.-])(?:\d{4}([-/.])\d{2}\1\d{2}|\d{2}([-/.])\d{2}\2\d{4})(?![\d-])", date),
    ("address", ".", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", address),
    ("card", None, r"(?<![\d.-])\d(?:[ -]?\d){12,}(?![\d-])", card),
]
_COMPILED = [(kind, sign, re.compile(pattern), change) for kind, sign, pattern, change in PATTERNS]
_DIGIT = re.compile(r"[0-9]")


def _card_places(found: re.Match[str]) -> list[tuple[int, int]]:
    """Where digits are laid out like a card number: unbroken, 4-6-5, or 4-4-4-4 with one separator.

    Other numbers may stand beside it.  A longer list of four-digit numbers holds cards only if all of it is cards.
    """
    start, groups = found.start(), [g.span() for g in re.finditer(r"\d+", found[0])]
    size = [b - a for a, b in groups]
    mark = [found[0][b] for _, b in groups[:-1]] + [""]
    places, i = [], 0
    while i < len(groups):
        n = 1
        if size[i] == 4:
            while i + n < len(groups) and size[i + n] == 4 and mark[i + n - 1] == mark[i]:
                n += 1
            cards = [(groups[k][0], groups[k + 3][1]) for k in range(i, i + n - 3, 4)]
            if n % 4 == 0 and all(is_card(found[0][a:b]) for a, b in cards):
                places += cards
            elif size[i + n - 1:i + n + 2] == [4, 6, 5]:
                places.append((groups[i + n - 1][0], groups[i + n + 1][1]))
        elif 13 <= size[i] <= 19:
            places.append(groups[i])
        i += n
    return [(start + a, start + b) for a, b in places]


@lru_cache(maxsize=100_000)
def _changed(change: Callable[[str, bytes], str | None], found: str, key: bytes) -> str | None:
    return change(found, key)


def pseudonymise_text(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with every value replaced, and the kinds of the values in order."""
    if not _DIGIT.search(text) and "@" not in text and "=" not in text and ":" not in text and "AKIA" not in text:
        return text, []
    spans: list[tuple[int, int, str, str]] = []
    for kind, sign, pattern, change in _COMPILED:
        if sign is None or sign in text:
            for m in pattern.finditer(text):
                for begin, end in _card_places(m) if kind == "card" else [m.span()]:
                    new = _changed(change, text[begin:end], key)
                    if new is not None and not any(a < end and begin < b for a, b, _, _ in spans):
                        spans.append((begin, end, new, kind))
    out, at = [], 0
    for begin, end, new, _ in sorted(spans):
        out += [text[at:begin], new]
        at = end
    return "".join(out) + text[at:], [s[3] for s in sorted(spans)]


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text``; add ``replaced`` (how many values) and ``kinds`` (of the values, in order).

    A NULL text stays NULL, with 0 values.  Other columns pass through, but for those with the names of the new ones,
    which are replaced.  Equal values get equal pseudonyms wherever ``key`` is the same.
    """
    rest = docs.drop("replaced", "kinds")
    columns = [c for c in rest.columns if c != "text"]
    schema = "".join(f"`{c}` {rest.schema[c].dataType.simpleString()}, " for c in columns) + PSEUDONYM_SCHEMA
    secret = key.encode()

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end in pieces(batch["text"]):
                some = batch.slice(row, end - row)
                new = [(None, []) if t is None else pseudonymise_text(t, secret) for t in some["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(some[c] for c in columns), pa.array([t for t, _ in new], pa.string()),
                     pa.array([len(k) for _, k in new], pa.int64()), pa.array([k for _, k in new], pa.list_(pa.string()))],
                    [*columns, "text", "replaced", "kinds"])

    return rest.select(*columns, "text").mapInArrow(change, schema)


def pseudonymised_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document with pseudonyms, under the key that the session setting names."""
    key = spark.conf.get(KEY_SETTING, "perkline")
    return pseudonymise(read_documents(spark, location).select("doc_id", "text"), key)
