"""Licence notices in texts, by a trained paragraph classifier.

A softmax regression over single words and pairs of words tells the licence families and plain text apart.  It is
trained on varied copies of public notices and on paragraphs of the corpus.  A paragraph that looks like a notice but
fits no family well enough, by a limit set on notices kept back from training, is ``unknown``; so is one that shares too
few words with the family's own notices.  Where a paragraph as a whole does not show a family, its passages around word
pairs of the notices are judged by themselves, so a notice is found in paragraphs of any length.  A paragraph is a line, but
passages run on over line breaks until an empty line, so a notice that is wrapped over several lines is found whole.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.storage import read_documents
from perkline.llm.words import column_bytes, mix, pieces, word_hashes

#: Usual notices of the licence families, as their publishers word them.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License."),
    ("apache", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("mit", "Released under the MIT License."),
    ("mit", "This project is licensed under the terms of the MIT license."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
            "the Software."),
    ("mit", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
            "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."),
    ("bsd", "Licensed under the BSD 3-Clause License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met:"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
            "disclaimer."),
    ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
            "products derived from this software without specific prior written permission."),
    ("bsd", "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
            "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
            "PURPOSE ARE DISCLAIMED."),
    ("isc", "Released under the ISC License."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("isc", "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
            "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions:"),
    ("boost", "Distributed under the Boost Software License, Version 1.0."),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("gfdl", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
             "Documentation License, Version 1.3 or any later version published by the Free Software Foundation."),
    ("odbl", "This database is made available under the Open Database License."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version."),
    ("gpl", "Released under the GNU General Public License v2.0 or later (GPL-2.0-or-later)."),
    ("gpl", "You should have received a copy of the GNU General Public License along with this program."),
    ("lgpl", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
             "option) any later version."),
    ("agpl", "Licensed under the GNU Affero General Public License, version 3."),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
             "option) any later version."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("public-domain", "This is free and unencumbered software released into the public domain."),
    ("public-domain", "To the extent possible under law, the author has waived all copyright and related rights (CC0 1.0)."),
    ("proprietary", "All rights reserved."),
    ("proprietary", "Copyright 2020 the authors. All rights reserved. No part may be reproduced without permission."),
]
NONE, UNKNOWN = "none", "unknown"
#: Expected number of corpus paragraphs in the training, and varied copies of each notice.
PLAIN_PARAGRAPHS, COPIES = 4000, 60
#: Share of kept-back notices that the probability limit has to let through; least share of words common with a notice.
PASSED, MIN_OVERLAP = 0.98, 0.5
#: A paragraph that has less than this in common with the notices of its likeliest family is plain text.
PLAIN_OVERLAP = 0.2
#: Word pairs of notices belong to one passage if they begin so many words apart at most: first with room for changed words,
#: then without, which parts notices that follow each other.  So many words on either side are judged with a passage.
APART, AROUND = (4, 1), 2

NOTICE_SCHEMA = "doc_id long, paragraph long, family string, probability double, overlap double, text string"


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the single words and word pairs of each paragraph (a line of a text).

    Returns the hashes, the paragraph of each, the number of words of each paragraph, and the offset of each paragraph's
    first byte, with one entry more.
    """
    data, offsets = column_bytes(column)
    words, starts, _, _ = word_hashes(data, offsets)
    breaks = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    owner = np.searchsorted(breaks, starts, side="right") - 1
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    inside = owner[1:] == owner[:-1]
    return (np.concatenate([words, pairs[inside]]), np.concatenate([owner, owner[1:][inside]]),
            np.bincount(owner, minlength=max(len(breaks) - 1, 0)), breaks)


def passages(column: pa.Array, known: np.ndarray) -> np.ndarray:
    """Runs of word pairs that are in ``known`` (sorted hashes), one row each: first and last paragraph, first and last byte
    of the run, and first and last byte with the words around it.  Runs are taken within paragraphs, and again across those
    that no empty line parts."""
    data, offsets = column_bytes(column)
    words, starts, ends, bounds = word_hashes(data, offsets)
    breaks = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    owner = np.searchsorted(breaks, starts, side="right") - 1
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    is_known = known[np.minimum(np.searchsorted(known, pairs), len(known) - 1)] == pairs
    parted = np.diff(owner) > 1
    parted[bounds[(bounds > 0) & (bounds < len(words))] - 1] = True
    block = np.concatenate([np.zeros(min(len(words), 1), np.int64), np.cumsum(parted)])
    out = [np.zeros((0, 6), np.int64)]
    for unit in (owner, block):
        at = np.flatnonzero(is_known & (unit[1:] == unit[:-1]))
        for apart in APART if len(at) else ():
            new = np.append(True, (np.diff(at) > apart) | (unit[at[1:]] != unit[at[:-1]]))
            first, last = at[new], at[np.append(new[1:], True)] + 1
            begin = np.maximum(first - AROUND, np.searchsorted(unit, unit[first]))
            end = np.minimum(last + AROUND, np.searchsorted(unit, unit[first], side="right") - 1)
            # A run within one paragraph keeps to it, whatever it was found in.
            inside = (owner[first] == owner[last]) & (unit is block)
            rows = np.stack([owner[first], owner[last], starts[first], ends[last], starts[begin], ends[end]], axis=1)
            out.append(rows[~inside])
    return np.unique(np.concatenate(out), axis=0)


@dataclass
class NoticeModel:
    families: list[str]
    keys: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    limit: float
    notices: list[tuple[str, np.ndarray]]

    def probabilities(self, hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The chance of each family for each paragraph."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        known = self.keys[at] == hashes
        at, owner = at[known], owner[known]
        scale = 1 / np.sqrt(np.maximum(sizes, 1))
        scores = np.stack([np.bincount(owner, self.weights[at, k], len(sizes)) for k in range(len(self.families))], axis=1)
        return _softmax(scores * scale[:, None] + self.bias)

    def overlap(self, family: str, hashes: np.ndarray) -> float:
        """The largest share of features that a paragraph has in common with a notice of the family."""
        own = np.unique(hashes)
        return max((2 * len(np.intersect1d(own, n, True)) / (len(own) + len(n)) for f, n in self.notices if f == family),
                   default=0.0)

    def judge(self, column: pa.Array, least: float) -> dict[int, tuple[str, float, float]]:
        """Family, probability and overlap of each paragraph that reads like a notice and has ``least`` overlap."""
        hashes, owner, sizes, _ = features(column)
        if not len(hashes):
            return {}
        chance = self.probabilities(hashes, owner, sizes)
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(len(sizes) + 1))
        out = {}
        for p in np.flatnonzero((chance[:, 0] < 0.5) & (sizes > 0)):
            best = 1 + int(chance[p, 1:].argmax())
            family, sure = self.families[best], float(chance[p, best])
            overlap = self.overlap(family, hashes[order[cuts[p]:cuts[p + 1]]])
            if overlap >= least:
                out[int(p)] = (family if sure >= self.limit and overlap >= MIN_OVERLAP else UNKNOWN, sure, overlap)
        return out

    def find(self, column: pa.Array) -> list[tuple[int, int, int, str, float, float]]:
        """Paragraph, first and last byte, family, probability and overlap of all notices in the texts.

        Of notices that overlap, one of a known family goes before an ``unknown`` one, then the one closest to its template.
        """
        data, offsets = column_bytes(column)
        breaks = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
        whole = self.judge(column, PLAIN_OVERLAP)
        parts = [r for r in passages(column, self.keys).tolist()
                 if r[0] != r[1] or whole.get(r[0], (UNKNOWN,))[0] == UNKNOWN]
        texts = [data[r[4]:r[5]].tobytes().replace(b"\n", b" ") for r in parts]
        judged = self.judge(pa.array(texts, pa.binary()), MIN_OVERLAP)
        found = [(parts[i][0], *parts[i][2:], *verdict) for i, verdict in judged.items()]
        found += [(p, *2 * (int(breaks[p]), int(breaks[p + 1])), *verdict) for p, verdict in whole.items()]
        taken, out = [], []
        for p, first, last, begin, end, *verdict in sorted(found, key=lambda row: (row[5] == UNKNOWN, -row[7], row[1], row[2])):
            place = bisect_left(taken, (first, last))
            if (place == 0 or taken[place - 1][1] <= first) and (place == len(taken) or taken[place][0] >= last):
                taken.insert(place, (first, last))
                out.append((p, begin, end, *verdict))
        return sorted(out)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _varied(plain: list[str], draw: np.random.Generator) -> list[tuple[str, str]]:
    """Copies of the notices with some words left out, and some with words of the corpus around them."""
    filler = " ".join(plain).split() or ["text"]
    out = []
    for family, notice in NOTICES:
        words = notice.split()
        for i in range(COPIES):
            kept = [w for w in words if i < 5 or draw.random() > 0.08]
            around = [filler[j] for j in draw.integers(0, len(filler), int(draw.integers(0, 4)) if i > 20 else 0)]
            out.append((family, " ".join(kept + around)))
    return out


def train(docs: DataFrame) -> NoticeModel:
    """Fit the classifier on the notices and on a sample of about ``PLAIN_PARAGRAPHS`` paragraphs of the corpus."""
    lines = docs.where(F.col("text").isNotNull())
    share = min(1.0, PLAIN_PARAGRAPHS / 4 / max(lines.count(), 1))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(10 ** 9)) < int(share * 10 ** 9)
    sample = lines.where(chosen).select(F.explode(F.slice(F.split("text", "\n"), 1, 20)).alias("line"))
    plain = sorted(r.line[:2000] for r in sample.where("line != ''").limit(2 * PLAIN_PARAGRAPHS).collect())
    notices = [(f, np.unique(features(pa.array([n]))[0])) for f, n in NOTICES]
    own = np.unique(np.concatenate([n for _, n in notices]))
    plain = [p for p in plain if np.isin(features(pa.array([p]))[0], own).mean() < 0.5]
    draw = np.random.default_rng(7)
    examples = _varied(plain, draw) + [(NONE, p) for p in plain] + [(NONE, "")]
    families = [NONE] + sorted({f for f, _ in NOTICES})
    target = np.array([families.index(f) for f, _ in examples])
    hashes, owner, sizes, _ = features(pa.array([t.replace("\n", " ") + "\n" for _, t in examples]))
    keys = own
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    known = keys[at] == hashes
    held = draw.random(len(examples)) < 0.2
    x = np.zeros((len(examples), len(keys)), np.float32)
    np.add.at(x, (owner[known], at[known]), 1)
    x /= np.sqrt(np.maximum(sizes, 1))[:len(examples), None]
    weights, bias = np.zeros((len(keys), len(families)), np.float32), np.zeros(len(families), np.float32)
    fit, wanted = x[~held], np.eye(len(families), dtype=np.float32)[target[~held]]
    for _ in range(400):
        off = _softmax(fit @ weights + bias) - wanted
        weights -= 5.0 * (fit.T @ off / len(fit) + 1e-5 * weights)
        bias -= 5.0 * off.mean(axis=0)
    kept_back = held & (target > 0)
    sure = _softmax(x[kept_back] @ weights + bias)[np.arange(kept_back.sum()), target[kept_back]]
    return NoticeModel(families, keys, weights, bias, float(np.quantile(sure, 1 - PASSED)), notices)


def licence_notices(docs: DataFrame, model: NoticeModel) -> DataFrame:
    """Every paragraph that reads like a licence notice, and every notice within other paragraphs or across their lines.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``, ``paragraph`` (its first line, from 0),
    ``family``, ``probability``, ``overlap`` (with the family's closest notice) and ``text``: the paragraph, or the passage
    of it that is the notice.  NULL and empty texts have no notices; repeated rows are each searched.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for row, end in pieces(batch["text"]):
                some = batch.slice(row, end - row)
                data, offsets = column_bytes(some["text"])
                breaks = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
                out = []
                for p, begin, end, family, sure, overlap in model.find(some["text"]):
                    doc = int(np.searchsorted(offsets, breaks[p], side="right")) - 1
                    out.append((some["doc_id"][doc].as_py(), int(p - np.searchsorted(breaks, offsets[doc])), family, sure,
                                overlap, data[begin:end].tobytes().decode().rstrip("\n")))
                types = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string()]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), types)],
                        ["doc_id", "paragraph", "family", "probability", "overlap", "text"])

    return docs.select("doc_id", "text").mapInArrow(scan, NOTICE_SCHEMA)


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """The licence notices of all documents."""
    docs = read_documents(spark, location)
    return licence_notices(docs, train(docs))
