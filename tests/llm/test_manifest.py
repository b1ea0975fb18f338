"""The tree of digests against a plain recursion, on invented rows."""

import hashlib
from itertools import groupby

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, size long, place string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def tree(nodes):
    """The root of a list of digests and the siblings of each."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            start = k - k % 16
            paths[i] += nodes[start:k] + nodes[k + 1:start + 16]
        at = [k // 16 for k in at]
        nodes = [digest("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r, r[4])))
    sources = [(name, list(part)) for name, part in groupby(order, key=lambda r: r[1])]
    trees = [tree([leaf(r, r[4]) for r in part]) for _, part in sources]
    root, above = tree([t[0] for t in trees])
    return sorted(((r[0], leaf(r, r[4]), subroot, root, digest("".join(path + up)), r[4] == r[5])
                   for (_, part), (subroot, paths), up in zip(sources, trees, above) for r, path in zip(part, paths)), key=str)


def check(spark, rows, partitions=5):
    from perkline.llm.manifest import verify
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA).repartition(partitions)
    got = verify(docs).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got), key=str) == expected(rows)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_proofs_of_sources_of_all_sizes(spark):
    """One text in five was changed on the way."""
    sizes = {None: 3, "": 1, "é": 16, "hot": 5000, "z": 17, "a": 257, "b": 256, "c": 272}
    rows = [(i, source, "xx" if i % 3 else None, None if i % 7 == 0 else i, f"Text é {i}", f"Text é {i}" if i % 5 else "text")
            for source, n in sizes.items() for i in range(n)]
    check(spark, rows + [(i, f"site{i}", None, 1, None, None) for i in range(40)])


def test_proofs_of_odd_rows(spark):
    rows = [(None, "s", None, None, None, None), (None, "s", None, None, "", ""), (3, "s", "x", 1, "a", "a"), (3, "s", "x", 1, "a", "a"),
            (3, "s", "x", 1, "b", "c"), (-5, "s", "", 0, "y" * 300_000, "y" * 300_000)]
    check(spark, rows)
    check(spark, rows[2:3])


def test_empty_table(spark):
    from perkline.llm.manifest import verify
    assert verify(spark.createDataFrame([], SCHEMA)).count() == 0
