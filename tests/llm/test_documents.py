"""The document operators against brute force, on small rows with nulls, repeated rows and clashing columns."""

import collections
import hashlib
import random
import re

import pytest

import corpus_pipeline
from moraflow.llm import (
    decontamination, exact_dedup, language_model, licenses, mixing, near_duplicates, repeated_passages, toxicity,
)

SCHEMA = "doc_id long, text string, source string, mark string, size string, row string"


def sentence(start: int, n: int) -> str:
    """``n`` distinct words made up for the test."""
    return " ".join(f"w{i}" for i in range(start, start + n))


def edited(text: str, *places: int) -> str:
    return " ".join(f"edit{i}" if i in places else w for i, w in enumerate(text.split()))


TEXTS = {
    1: sentence(0, 120), 2: sentence(0, 120), 3: edited(sentence(0, 120), 30), 4: "W0  " + sentence(1, 119) + "\n",
    5: sentence(500, 60) + " " + sentence(20, 55), 6: None, 7: "", 8: " \t", 9: "one", 10: "One", 11: "a b", 12: "again " * 200,
    13: "again " * 90, 14: "Ünïcode çedille " + sentence(900, 14), 15: sentence(3000, 30_000), 16: "x" * 100_000,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "m", "s", "r") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Rows without identifier and exactly repeated rows."""
    rows = [(None, "no id here", None, "", "", ""), (1, "twice", "a", "", "", ""), (1, "twice", "a", "", "", ""), (2, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, odd_docs, no_docs, monkeypatch):
    groups = collections.defaultdict(list)
    for i, t in TEXTS.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    for slice_rows in (exact_dedup.SLICE_ROWS, 1):  # whole groups, and groups cut into slices
        monkeypatch.setattr(exact_dedup, "SLICE_ROWS", slice_rows)
        found = exact_dedup.duplicate_groups(docs).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
        assert {r[0]: tuple(r[1:]) for r in found} == expected
    assert exact_dedup.without_duplicates(odd_docs).count() == 3
    assert exact_dedup.without_duplicates(no_docs).collect() == []


def test_benchmark_passages(spark, docs, odd_docs, no_docs):
    items = [(1, sentence(25, 14)), (2, "ONE"), (3, None), (4, "..."), (5, "ÜNÏCODE"), (6, "çedille w900"), (7, "again " * 12), (None, sentence(510, 10))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = collections.defaultdict(set)
    for i, t in items:
        w = words(t)
        for a in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[a:a + 10])].add("" if i is None else str(i))
    expected = {}
    for i, t in TEXTS.items():
        w, hit, found = words(t), set(), set()
        for n in {len(k) for k in windows}:
            for a in range(len(w) - n + 1):
                if tuple(w[a:a + n]) in windows:
                    hit.update(range(a, a + n))
                    found |= windows[tuple(w[a:a + n])]
        expected[i] = (len(w), len(hit), sorted(found))
    for limit in (100_000, 0):  # fingerprints broadcast, and joined by a shuffle
        rows = decontamination.contamination(docs, benchmark, max_broadcast_rows=limit).select("row.doc_id", "n_words", "n_hit", "items").collect()
        assert {r[0]: tuple(r[1:]) for r in rows} == expected
    assert decontamination.without_contaminated(odd_docs, benchmark).count() == 4
    assert decontamination.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.contamination(no_docs, benchmark).collect() == []


def test_near_duplicates(docs, odd_docs, no_docs):
    sets = {}
    for i, t in TEXTS.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(odd_docs).count() == 4
    assert near_duplicates.near_duplicate_groups(no_docs).collect() == []


def test_near_duplicates_in_a_family_of_texts_just_below_the_limit(spark):
    draw, n = random.Random(1), 400
    texts = [" ".join(f"edit{i}-{at}" if at in places else f"w{at}" for at in range(200))
             for i in range(n) for places in [draw.sample(range(200), 8)]]
    sets = [set(zip(w, w[1:])) for w in map(str.split, texts)]
    group = list(range(n))
    for a in range(n):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if group[a] != group[b] and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert 1 < len(set(group)) < n
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_pipeline_keeps_texts_that_differ_in_several_words(spark):
    texts = [sentence(0, 100), edited(sentence(0, 100), 20, 40, 60, 80), edited(sentence(0, 100), 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()) == [0, 1]


def test_repeated_passages(docs, odd_docs, no_docs):
    first, expected = {}, {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in TEXTS.items()}
    for i, w in split.items():
        for a in range(len(w) - 49):
            first.setdefault(tuple(w[a:a + 50]), i)
    for i, w in split.items():
        gone = {b for a in range(len(w) - 49) if first[tuple(w[a:a + 50])] < i for b in range(a, a + 50)}
        expected[i] = (len(w), len(gone), " ".join(x for a, x in enumerate(w) if a not in gone))
    assert {r[0]: tuple(r[1:]) for r in repeated_passages.without_repeated_passages(docs).collect()} == expected
    assert sorted(r.kept_text for r in repeated_passages.without_repeated_passages(odd_docs).collect()) == ["", "no id here", "twice", "twice"]
    assert repeated_passages.without_repeated_passages(no_docs).collect() == []


def test_mixing_meets_targets(spark, docs, odd_docs, no_docs):
    rows = [(i, "word " * (i % 7 + 1), "abcd"[i % 4] if i % 9 else None, "", "", "") for i in range(3000)]
    big = spark.createDataFrame(rows, SCHEMA)
    taken = mixing.sample_copies(big).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").toPandas()
    assert (taken.copies <= 3).all()
    per_source = taken.assign(words=taken.copies * taken["size"]).groupby("source", dropna=False).agg(
        {"words": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (per_source["size"] == per_source.source_size).all()
    assert abs(per_source.target.sum() - taken["size"].sum()) < 1e-6
    assert ((per_source.words - per_source.target).abs() <= 7).all()
    assert mixing.mixture(big).columns == big.columns
    assert mixing.mixture(big).count() == taken.copies.sum()
    assert mixing.sample_copies(odd_docs).count() == 4
    assert mixing.mixture(no_docs).collect() == []


def test_toxicity_on_held_out_texts(spark, no_docs, odd_docs):
    # invented texts: one made-up insult marks the toxic ones
    rows = [(i, f"{sentence(i * 3 % 50, 20)}{' you glorph' if i % 4 == 0 else ''} {sentence(i % 30, 10)}", None, "", "", "") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    scored = docs.where("doc_id >= 300").select("doc_id", toxicity.classifier(docs, labels)(docs.text).alias("score")).collect()
    assert len(scored) == 100 and all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored)
    assert toxicity.without_toxic(odd_docs, labels.limit(0)).count() == 4
    assert toxicity.without_toxic(no_docs, labels).collect() == []


def test_language_model(docs, odd_docs, no_docs):
    scored = {r.doc_id: r for r in language_model.score_texts(docs, docs).collect()}
    tokens = {i: len((t or "").split()) + 1 for i, t in TEXTS.items()}
    assert {i: r.n_tokens for i, r in scored.items()} == tokens
    assert all(r.n_known == r.n_tokens and r.train_tokens == sum(tokens.values()) for r in scored.values())
    assert all(r.score < 0 for r in scored.values()) and scored[12].score > scored[1].score
    assert language_model.score_texts(odd_docs, no_docs).count() == 4


def test_license_statements(spark):
    rows = [(1, "Some code. Released under the MIT License.\nMore"), (2, "Licensed under the Apache License, Version 1.1."), (3, None), (4, ""),
            (5, "Copyright 2020 A. Person. All rights reserved.")]
    found = licenses.license_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (5, "all-rights-reserved")}


def test_several_licenses_and_denials(spark):
    # statements made up for the test
    rows = [(1, "Licensed under the MIT License or the Apache License, Version 2.0."), (2, "This file is not released under the MIT License."),
            (3, "Licensed under the MIT License, not the Apache License, Version 2.0."),
            (4, 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
            (5, "Released under the BSD 2-Clause License."), (6, "Mozilla Public License Version 2.0"), (7, "word " * 40_000 + "license"), (8, "All rights reserved."), (8, "All rights reserved.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    found = sorted((r.doc_id, r.license) for r in licenses.license_statements(docs).collect())
    assert found == [(1, "Apache-2.0"), (1, "MIT"), (3, "MIT"), (4, "Apache-2.0"), (5, "BSD-2-Clause"), (6, "MPL-2.0"), (8, "all-rights-reserved"), (8, "all-rights-reserved")]
    assert licenses.license_statements(docs.limit(0)).collect() == []


def test_license_texts_and_headers(spark):
    # shortened license texts and headers, laid out for the test
    gnu = "/*\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n" \
          " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n */"
    texts = {
        "MIT": ["""MIT License\n\nCopyright (c) 2020 A. Person\n\nPermission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:\n\nThe above copyright notice""",
                "import os\n# SPDX-License-Identifier: MIT\nprint()", "This is released under\nthe MIT License.",
                "Notes\nReleased under the MIT License."],
        "BSD-3-Clause": ["""3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""],
        "GPL-3.0": [gnu.format(""), "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright"],
        "LGPL-3.0": [gnu.format("Lesser ")],
        "ISC": ["SPDX-License-Identifier: ISC\nmit"],
        None: ["SPDX-License-Identifier: Zlib\nmit"],
    }
    rows = [(text, name) for name, group in texts.items() for text in group]
    found = licenses.license_statements(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (_, name) in enumerate(rows) if name]
