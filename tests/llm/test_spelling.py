"""Spelling variants against a comparison of all pairs, on invented words."""

import random
import re
from collections import Counter


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def invented_texts():
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randrange(5, 10))) for _ in range(400)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "abcabc", "abcabcd", "bcabcd", "x" * 63, "x" * 64, "x" * 65, "x" * 66, "y" * 300,
              "y" * 150 + "z" + "y" * 149, "x" * 30 + "q" + "x" * 33}
    bag = [w for w in sorted(words) for _ in range(draw.choice([4, 5, 6, 30, 160, 900]))]
    draw.shuffle(bag)
    texts = [draw.choice([" ", "-", "1", "\n", "漢", "ā"]).join(bag[i:i + 500]) for i in range(0, len(bag), 500)]
    return texts + [None, "", "  ", "UPPERÀ " * 5 + "uPPeRÀ", "12 3", texts[0], texts[0]]


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    from perkline.llm import spelling
    monkeypatch.setattr(spelling, "WINDOW_BYTES", 1000)
    texts = invented_texts()
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    want = expected(texts)
    assert got == want
    assert sum(w != v[1] for w, v in want.items()) > 30 and any(v[0] != v[1] for v in want.values() if v[0])


def test_empty_table(spark):
    from perkline.llm.spelling import spelling_variants
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
