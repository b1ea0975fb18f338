"""Equal texts against a dictionary, on invented rows."""

import hashlib
import random
import re

import numpy as np
import pytest

SCHEMA = "doc_id long, text string, entry long, key string"


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(squeezed(text), []).append((-len(text or ""), i is None, i))
    out = []
    for content, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        out += [(i, keep, len(members), hashlib.sha256(content).hexdigest()) for _, _, i in members]
    return sorted(out, key=str)


def invented_rows():
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(["ab", "é", "c\td", " ", "漢"], k=draw.randrange(4)))) for i in range(300)]
    rows += [(400 + i, "hot text" + " " * (i % 3)) for i in range(150)]
    return rows + [(1, None), (None, "ab"), (None, "only here"), (None, None), (7, "twice"), (7, "twice"), (8, "x" * 200_000),
                   (9, "x " * 200_000)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_equal_texts(spark, partitions, monkeypatch):
    from perkline.llm import exact_duplicates
    monkeypatch.setattr(exact_duplicates, "BUCKET_BYTES", 2000)
    rows = invented_rows()
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in rows], SCHEMA).repartition(partitions)
    got = exact_duplicates.exact_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected(rows)
    kept = [r for r in got if r.kept]
    assert len({r.text_sha256 for r in kept}) == len(kept) == len({squeezed(t) for _, t in rows})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_overfull_buckets_are_split():
    from perkline.llm.exact_duplicates import split_buckets
    assert split_buckets(np.array([1, 1, 1, 1]), 4).tolist() == [0]
    assert split_buckets(np.array([1, 1, 5, 1]), 4).tolist() == [0, 0, 1, 2]
    assert split_buckets(np.array([2, 2, 2, 2, 0, 0, 0, 0]), 4).tolist() == [0, 1, 2, 2]


def test_texts_that_share_a_key_are_compared():
    import pyarrow as pa
    from perkline.llm.exact_duplicates import _chain
    rows = [(1, 5, b"a"), (2, 5, b"b"), (3, 5, b"a"), (4, 6, b"a"), (5, 7, b"c"), (6, 7, b"c")]
    table = pa.table({"entry": [r[0] for r in rows], "key": [r[1] for r in rows], "copies": [1] * 6, "best_chars": [1] * 6,
                      "best_id": [r[0] for r in rows], "best_row": [r[0] for r in rows], "squeezed": [r[2] for r in rows]})
    for size in (1, 2, 6):
        got = {r["entry"]: (r["keep_id"], r["group_size"]) for b in _chain(iter(table.to_batches(size))) for r in b.to_pylist()}
        assert got == {1: (1, 2), 3: (1, 2), 2: (2, 1), 4: (4, 1), 5: (5, 2), 6: (5, 2)}


def test_empty_table(spark):
    from perkline.llm.exact_duplicates import exact_duplicates
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
