"""Corpus operators on small invented texts, against brute force, round trips and odd rows."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, spans string"


def words(seed, n):
    draw = random.Random(seed)
    return [draw.choice("bdfgklmnprst") + draw.choice("aeiou") + draw.choice("bdfgklmnprst") + str(draw.randrange(50))
            for _ in range(n)]


def texts():
    """Copies, edited copies, shared passages, and NULL, empty, blank and very long texts."""
    base = words(1, 120)
    edited = base[:60] + ["changed"] + base[61:]
    half = base[:60] + words(2, 60)
    out = [" ".join(base), " ".join(base), " ".join(edited), " ".join(half), None, "", "  \n\t ", "one two",
           "one two", "a  b\n\n c <|endoftext|> d ", "é ü ß 漢字 " * 40, " ".join(words(3, 20_000)), "z" * 500]
    return out + [" ".join(words(s, 40) + base[20:50]) for s in range(4, 12)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, t, "xx" if i % 2 else None, f"s{i % 3}", len(t or ""), "clash", "clash")
            for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    return {3 * i + 1: t or "" for i, t in enumerate(texts())}


def shingles(text):
    own = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
           .translate({i: " " for i in range(9, 14)}).split(" ") if w]
    return {tuple(own[i:i + 5]) for i in range(max(len(own) - 4, 1))} if own else set()


def test_near_duplicate_groups(docs, rows):
    from perkline.llm.near_duplicates import near_duplicates
    sets = {i: shingles(t) for i, t in rows.items()}
    group = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_sketch_estimates_similarity():
    from perkline.llm.near_duplicates import joint_estimate, sketches
    draw = np.random.default_rng(5)
    common, rest = draw.integers(0, 2**63, 600, dtype=np.uint64), draw.integers(0, 2**63, 200, dtype=np.uint64)
    a, b = np.concatenate([common, rest[:100]]), np.concatenate([common, rest[100:]])
    found = sketches(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
    estimate = joint_estimate(found[:1], found[1:], np.array([700.0]), np.array([700.0]))[0]
    assert abs(estimate - 600 / 800) < 0.15


def brute_repeats(rows):
    seen, out = set(), {}
    for i in sorted(rows):
        data = rows[i].encode()
        gone = [False] * len(data)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = [True] * 100
            seen.add(data[p:p + 100])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_passages(docs, rows, crowd, monkeypatch):
    from perkline.llm import repeated_passages
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == brute_repeats(rows)


def test_repeated_passages_keep_every_row_when_ids_repeat(spark):
    from perkline.llm.repeated_passages import remove_repeats
    long = " ".join(words(41, 40))
    rows = [(1, long), (1, long), (2, None), (3, None), (3, None), (4, "b"), (4, "a"), (4, None), (5, long), (None, None),
            (None, long)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(i, 0 if i == 5 else len(t or "")) for i, t in rows]
    assert sorted(((r.doc_id, len(r.kept)) for r in got), key=str) == sorted(want, key=str)


def test_repeated_passages_settle_alike_in_any_batches():
    from perkline.llm.repeated_passages import _settle
    draw = random.Random(3)
    rows = sorted({(draw.randrange(6), draw.randrange(3), draw.randrange(9), draw.randrange(3)) for _ in range(90)})
    batch = pa.RecordBatch.from_pydict({
        "anchor": [r[0] for r in rows], "content": [r[1] for r in rows], "doc_id": [r[2] for r in rows],
        "first": [r[3] for r in rows], "before": pa.array([0] * len(rows), pa.int32()),
        "strings": pa.array([5] * len(rows), pa.int32())})
    whole = sorted(map(repr, (r for b in _settle(iter([batch])) for r in b.to_pylist())))
    for size in (1, 2, 3, 7):
        cut = (batch.slice(i, size) for i in range(0, len(batch), size))
        assert sorted(map(repr, (r for b in _settle(cut) for r in b.to_pylist()))) == whole


def plain_ids(text, end):
    from perkline.llm.tokens import encoder
    return np.array(encoder().tokenizer.encode(text, add_special_tokens=False).ids + [end], "<u4")


def test_token_files_round_trip(docs, rows, scratch):
    from perkline.llm.token_files import read_token_files, write_token_files
    files = write_token_files(docs, f"{scratch}/tokens")
    start = 0
    got = {r.doc_id: r for r in read_token_files(files, f"{scratch}/tokens").collect()}
    assert set(got) == set(rows)
    for i in sorted(rows):
        want = plain_ids(rows[i], 2)
        assert got[i].start == start and bytes(got[i].ids) == want.tobytes()
        start += len(want)


def test_packing_by_powers_of_two(docs, rows):
    from perkline.llm.packing import pack_documents
    got = sorted(pack_documents(docs).collect(), key=lambda r: (r.doc_id, r.start))
    assert len({r.sequence_id for r in got}) == len(got)
    assert all(r.length & (r.length - 1) == 0 and r.length <= 2048 for r in got)
    for i, text in rows.items():
        own = [r for r in got if r.doc_id == i]
        assert b"".join(bytes(r.ids) for r in own) == plain_ids(text, 1).tobytes()
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]


def test_fingerprints_of_edited_texts(docs, rows):
    from perkline.llm.simhash import fingerprint_documents
    got = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    ids = sorted(rows)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        half = len(rows[i]) // 2
        edited = rows[i][:len(rows[i]) - half] + rows[after][:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(rows[i])
    assert got[1].fingerprint == got[4].fingerprint and got[1].near_next == 1.0


def test_near_fingerprints_equal_brute_force(spark):
    from perkline.llm.simhash import near_fingerprints
    draw = random.Random(9)
    base = [draw.getrandbits(256) for _ in range(6)]
    prints = sorted({f"{b ^ sum(1 << k for k in draw.sample(range(256), n)):064x}" for b in base for n in range(12)})
    table = spark.createDataFrame([(p,) for p in prints] + [(None,)], "fingerprint string")
    got = {(r.query, r.fingerprint, r.distance) for r in near_fingerprints(table, table).collect()}
    want = {(a, b, d) for a in prints for b in prints if (d := (int(a, 16) ^ int(b, 16)).bit_count()) <= 7}
    assert got == want


def test_similar_texts_are_counted(spark, scratch):
    from perkline.llm.simhash import count_similar, document_fingerprints
    base = words(51, 200)
    rows = [(0, " ".join(base)), (1, " ".join(base)), (2, " ".join(base[:100] + ["changed"] + base[101:])),
            (3, " ".join(base[:185] + words(52, 15))), (4, " ".join(words(53, 200))), (50, " ".join(words(54, 200)))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.n_near for r in document_fingerprints(spark, scratch).collect()}
    assert got == {0: 3, 1: None, 2: None, 3: None, 4: None, 50: 0}
    draw = random.Random(8)
    start = draw.getrandbits(256)
    prints = [f"{start ^ sum(1 << k for k in draw.sample(range(256), n)):064x}" for n in range(0, 120, 3)] * 2
    table = spark.createDataFrame([(p,) for p in prints] + [(None,)], "fingerprint string")
    assert {r.fingerprint: r.found for r in count_similar(table, table).collect()} == {
        a: sum((int(a, 16) ^ int(b, 16)).bit_count() <= 50 for b in prints) for a in prints}


def test_shared_lines_keep_their_first_occurrence(spark):
    """Columns named like the operator's own values pass through."""
    from perkline.llm.line_dedup import drop_shared_lines
    rows = [(i, f"own {i}\nfooter \n\n" + ("twice" if i < 2 else "x"), f"site{i}", "c", "d", 5) for i in range(12)]
    rows += [(12, None, "site1", "c", "d", 5), (13, "", None, "c", "d", 5), (13, "", None, "c", "d", 5)]
    got = drop_shared_lines(spark.createDataFrame(
        rows, "doc_id long, text string, source string, gone string, places string, text_hash int"), min_sites=10).collect()
    assert all((r.gone, r.places, r.text_hash) == ("c", "d", 5) for r in got) and len(got) == 15
    seen, want = set(), {}
    for i, text, *_ in rows:
        lines = [] if text is None else text.split("\n")
        kept = [line for line in lines if not ((k := line.strip()) in ("footer", "x") and (k in seen or seen.add(k)))]
        want[i] = (None if text is None else "\n".join(kept), len(lines) - len(kept))
    assert {r.doc_id: (r.text, r.removed_lines) for r in got} == want


def test_languages_of_unseen_texts(spark):
    from perkline.llm.language import document_languages, held_out, identify, train
    from pyspark.sql import functions as F
    sounds = {"aa": ["lo", "mi", "ra"], "bb": ["sht", "krz", "ek"]}
    draw = random.Random(4)
    rows = [(i, " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows + [(500, None, "aa"), (501, "12 %", None)], "doc_id long, text string, lang string")
    got = identify(docs, train(docs)).withColumn("held", held_out(F.col("doc_id"))).collect()
    assert all(r.lang_pred == r.lang and not r.rejected for r in got if r.doc_id < 500)
    assert {r.held for r in got} == {True, False}
    assert all(r.held == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    assert all(r.lang_pred == "und" and r.score == 0 and r.rejected for r in got if r.doc_id >= 500)


def test_a_language_of_any_size_is_sampled():
    from perkline.llm.language import sampled_share
    for n in (1, 3000, 10**7, 10**10, 10**13):
        expected = n * sampled_share(n, 2000) / 2**63
        assert min(n, 2200) * 0.999 <= expected <= min(n, 2200) * 1.001


def test_letters_beyond_the_first_65536_characters():
    from perkline.llm.language import sequences
    letters = [int(((sequences([t])[0] & np.uint64(0xFFFF)) > 0).sum()) for t in ("😀🎉 👍", "𐐨𐐩 😀", "a😀b", "\uffff")]
    assert letters == [0, 2, 2, 0]


def test_junk_is_rejected_where_all_texts_are_short(spark):
    """The corrupted texts below are made up for the test."""
    from perkline.llm.language import identify, train
    draw = random.Random(6)
    rows = [(i, " ".join("".join(draw.choices(["lo", "mi", "ra", "ten"], k=3)) for _ in range(30)), "aa")
            for i in range(120)]
    junk = [(i, "".join(draw.choices("qxzjwvkpyhgbdfcus ", k=200)), None) for i in range(500, 510)]
    docs = spark.createDataFrame(rows + junk, "doc_id long, text string, lang string")
    assert {r.doc_id for r in identify(docs, train(docs)).where("rejected").collect()} == set(range(500, 510))


def test_benchmark_copies_found_after_edits(spark):
    from perkline.llm.contamination import benchmark_copies
    item, other = words(21, 40), words(22, 40)
    changed = item[:10] + ["new"] + item[11:25] + item[26:]
    rows = [(1, " ".join(words(23, 50) + item + words(24, 50))), (2, " ".join(changed)), (3, " ".join(words(25, 200))),
            (4, None), (5, ""), (1, " ".join(words(23, 50) + item + words(24, 50)))]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (None, "x")],
                                  "item_id long, text string")
    got = benchmark_copies(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 7), (2, 7)}


def test_benchmark_copies_found_however_common(spark):
    from perkline.llm.contamination import benchmark_copies
    item = words(31, 40)
    partly = item[:20] + [w if i % 4 else "new" for i, w in enumerate(item[20:])]
    rows = [(i, " ".join(partly)) for i in range(30)] + [(30, " ".join(item)), (31, " ".join(item[:4] + words(32, 60)))]
    got = benchmark_copies(spark.createDataFrame(rows, "doc_id long, text string"),
                           spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id for r in got} == set(range(31))


def test_a_common_phrase_makes_no_candidates(spark):
    from perkline.llm.contamination import rare_seeds, seeds
    phrase = words(71, 4)
    texts = {name: spark.createDataFrame([(i, " ".join(words(s + i, 15) + phrase + words(s + 500 + i, 15))) for i in range(60)],
                                         "id long, text string") for name, s in (("docs", 2000), ("items", 4000))}
    known = seeds(texts["items"]).withColumnRenamed("id", "item_id").withColumnRenamed("place", "item_place")
    hits = seeds(texts["docs"])
    assert hits.join(known, "seed").count() == 3600 and hits.join(rare_seeds(known, hits), "seed").count() == 0


def test_parts_of_seven_unchanged_words_are_found(spark):
    """Each document has its items' words in parts of seven, with another word between them."""
    from perkline.llm.contamination import benchmark_copies
    items = [words(8000 + i, 48) for i in range(40)]
    edited = [[("new" + w if k % 8 == 7 else w) for k, w in enumerate(item)] for item in items]
    docs = [(i, " ".join(words(9000 + i, 30) + text + words(9500 + i, 30))) for i, text in enumerate(edited)] * 2
    got = benchmark_copies(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(40)}


def test_long_parts_of_long_benchmark_items(spark):
    from perkline.llm.contamination import benchmark_copies
    item = words(33, 200)
    rows = [(1, " ".join(words(34, 50) + item[60:155] + words(35, 50))), (2, " ".join(words(36, 50) + item[60:75]))]
    got = benchmark_copies(spark.createDataFrame(rows, "doc_id long, text string"),
                           spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.similarity) for r in got] == [(1, 0.475)]


def test_pseudonyms_keep_format_and_links():
    """The personal data below is made up for the test."""
    from perkline.llm.pseudonyms import luhn_digit, permute, pseudonymise_text
    assert sorted(permute(v, 1000, b"k", "x") for v in range(1000)) == list(range(1000))
    card = "411111111111111" + luhn_digit("411111111111111")
    text = f"Call +1 (555) 010-1234, mail jo.5@mail.example, pay {card}, from 10.1.2.3 on 2024-02-29. Not 1234567890123456."
    new, kinds = pseudonymise_text(text, b"secret")
    assert kinds == ["phone", "mail", "card", "address", "date"]
    assert "010-1234" not in new and card not in new and "jo.5" not in new and "1234567890123456" in new
    digits = new.split("pay ")[1].split(",")[0]
    assert len(digits) == 16 and luhn_digit(digits[:-1]) == digits[-1]
    assert pseudonymise_text(f"again {card}", b"secret")[0] == f"again {digits}"
    assert pseudonymise_text("nothing here", b"secret") == ("nothing here", [])


@pytest.mark.parametrize("text", ["4111 1111 1111 1111 123", "4111111111111111 12/27", "2 4111111111111111",
                                  "123456 4111 1111 1111 1111", "4111-1111-1111-1111 5500-0000-0000-0004"])
def test_card_numbers_beside_other_numbers(text):
    """The card numbers are made up for the test."""
    from perkline.llm.pseudonyms import pseudonymise_text
    new, kinds = pseudonymise_text(text, b"secret")
    assert kinds == ["card"] * (2 if "5500" in text else 1)
    assert "4111" not in new and "5500" not in new and len(new) == len(text)


def test_plain_numbers_are_left_alone():
    from perkline.llm.pseudonyms import pseudonymise_text
    draw = random.Random(12)
    for low, high, n in ((10, 100, 20), (100, 1000, 10), (1900, 2030, 6), (1000, 10_000, 22), (10**5, 10**6, 9)):
        for _ in range(300):
            text = " ".join(str(draw.randrange(low, high)) for _ in range(n))
            assert pseudonymise_text(text, b"secret") == (text, [])


@pytest.mark.parametrize("text", ["378282246310005", "3782 822463 10005", "no 1234 3782-822463-10005", "5555555555554444"])
def test_card_layouts(text):
    """The card numbers are public examples."""
    from perkline.llm.pseudonyms import is_card, pseudonymise_text
    new, kinds = pseudonymise_text(text, b"secret")
    assert kinds == ["card"] and new != text
    at = text.index("3782") if "3782" in text else 0
    assert is_card(new[at:]) and new[:at] == text[:at]


def test_licence_notices(spark):
    from perkline.llm.licences import licence_notices, train
    rows = [(i, "\n".join(" ".join(words(100 * i + k, 12)) for k in range(5))) for i in range(40)]
    rows += [(90, "some text\nLicensed under the Apache License, Version 2.0.\nmore"), (91, None), (92, ""),
             (93, "Released under the MIT License.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.paragraph, r.family) for r in licence_notices(docs, train(docs)).collect()}
    assert got == {(90, 1, "apache"), (93, 0, "mit")}


def test_licence_notices_inside_long_paragraphs(spark):
    from perkline.llm.licences import licence_notices, train
    rows = [(i, "\n".join(" ".join(words(100 * i + k, 12)) for k in range(5))) for i in range(40)]
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    before, after = " ".join(words(61, 300)), " ".join(words(62, 60))
    rows += [(90, f"x\n{before} {mit} {after}"), (91, f"{before} {apache}"), (92, f"{mit} {before} {apache} {after}"),
             (93, f"{before} under the old tree {after}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.paragraph, r.family) for r in licence_notices(docs, train(docs)).collect())
    assert got == [(90, 1, "mit"), (91, 0, "apache"), (92, 0, "apache"), (92, 0, "mit")]


def test_licence_notices_over_several_lines(spark):
    """Wrapped notices are found whole, as text and as a comment; their families are told apart."""
    import textwrap

    from perkline.llm.licences import NOTICES, licence_notices, train
    rows = [(i, "\n".join(" ".join(words(100 * i + k, 12)) for k in range(5))) for i in range(40)]
    long = [(family, notice) for family, notice in NOTICES if len(notice) > 150]
    want = set()
    for i, (family, notice) in enumerate(long):
        lines = textwrap.wrap(notice, 75)
        rows += [(100 + i, "\n".join(["Some title", "", *lines, "", "more text"])),
                 (200 + i, "\n".join(["/*", *[" * " + line for line in lines], " */"]))]
        want |= {(100 + i, 2, family), (200 + i, 1, family)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.paragraph, r.family) for r in licence_notices(docs, train(docs)).collect()]
    assert len(long) > 8 and {"gpl", "isc"} <= {f for f, _ in long}
    assert sorted(got) == sorted(want)


def test_licence_notices_with_changed_words(spark):
    """Of notices with one word in fifteen replaced, nine in ten keep their family; plain text stays clean."""
    import random

    from perkline.llm.licences import NOTICES, licence_notices, train
    draw = random.Random(5)
    plain = [(i, "\n".join(" ".join(words(100 * i + k, 12)) for k in range(5))) for i in range(60)]
    altered, want = [], {}
    for i in range(400):
        family, notice = NOTICES[i % len(NOTICES)]
        copy = [draw.choice(words(i, 20)) if draw.random() < 1 / 15 else w for w in notice.split()]
        altered.append((1000 + i, "\n".join([" ".join(words(i, 9)), "", " ".join(copy)])))
        want[1000 + i] = family
    docs = spark.createDataFrame(plain + altered, "doc_id long, text string")
    model = train(spark.createDataFrame(plain, "doc_id long, text string"))
    got = [(r.doc_id, r.family) for r in licence_notices(docs, model).collect() if r.family != "unknown"]
    right = sum(want.get(i) == family for i, family in got)
    assert right / len(want) >= 0.9 and right / len(got) >= 0.95, (right, len(got), len(want))


def test_empty_tables(spark, docs):
    from perkline.llm import contamination, language, line_dedup, near_duplicates, packing, repeated_passages, simhash
    none = docs.where("false")
    bench = spark.createDataFrame([], "item_id long, text string")
    for df in (near_duplicates.near_duplicates(none), repeated_passages.remove_repeats(none), packing.pack_documents(none),
               simhash.fingerprint_documents(none), line_dedup.drop_shared_lines(none),
               language.identify(none, language.train(none)), contamination.benchmark_copies(none, bench)):
        assert df.count() == 0
