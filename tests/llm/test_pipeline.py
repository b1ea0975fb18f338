"""The pipeline's stages on invented documents whose own columns have the stages' names."""

import random


def test_stages_return_the_documents_columns_as_they_were(spark, scratch):
    from corpus_pipeline import STAGES
    draw = random.Random(5)
    words = ["".join(draw.choices(["lo", "mi", "ra", "ten"], k=3)) for _ in range(300)]
    rows = [(i, " ".join(draw.choices(words, k=60)) + "\nfooter", "aa", f"site{i % 15}", 0, 0.25, True, 7, "g", [i]) for i in range(90)]
    rows += [(200, None, "aa", "site1", 0, 0.25, True, 7, "g", None), (201, "12 %", None, None, 0, 0.25, True, 7, "g", None),
             (202, rows[5][1], None, "site1", 0, 0.25, True, 7, "g", [1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, "
                                       "rejected boolean, removed_lines int, gone string, `column 1` array<int>")
    spark.createDataFrame([(1, " ".join(rows[7][1].split()[5:45]))], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    left = docs
    for name, stage in STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.dtypes == docs.dtypes, name
        left = spark.createDataFrame(left.collect(), docs.schema)
    got = {r.doc_id: r for r in left.collect()}
    assert set(got) == set(range(90)) - {7}
    for i, r in got.items():
        assert tuple(r)[5:] == rows[i][5:] and r.n_chars == len(r.text) and r.lang == "aa"
        assert r.text == rows[i][1].removesuffix("\nfooter") or i == 0
    assert STAGES[-1][1](spark, left, scratch).select("doc_id").distinct().count() == 89
