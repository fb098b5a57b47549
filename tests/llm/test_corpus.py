"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests: random words, with copies and passages planted in them.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carescope.llm import language_id, licenses, toxicity
from carescope.llm.decontamination import contamination, decontaminate
from carescope.llm.html_text import extract_text, main_text
from carescope.llm.line_dedup import LineRuns, dedup_lines
from carescope.llm.packing import pack, pack_documents
from carescope.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_links
from carescope.llm.substring_dedup import dedup_passages
from carescope.llm import vector_search
from carescope.llm.vector_search import top_k

SCHEMA = "doc_id long, text string, id string, gram int"  # with columns named like the operators' own


def make_texts(seed=1, n=60):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 5)))
    shared = " ".join(word() for _ in range(30))
    texts = [None, "", " \t\n", "Ünï", "x " * 300]
    for i in range(n):
        lines = [" ".join(word() for _ in range(rng.randint(1, 12))) for _ in range(rng.randint(1, 8))]
        if i % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), shared)
        if i % 7 == 0:
            lines.append("  " + shared.upper().replace("É", "é") + " ")
        texts.append("\n".join(lines))
        if i % 5 == 0:
            texts.append(texts[-1])
            texts.append(texts[-2] + " " + word())
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(make_texts())]
    return spark.createDataFrame(rows + rows[10:12] + [(None, "a b c", "x", 1)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(make_texts()))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df):
    return {r.doc_id: r for r in df.collect() if r.doc_id is not None}


def test_contamination(spark, docs, texts):
    items = [(1, texts[5]), (2, "ünï"), (3, None), (4, ""), (None, texts[9]), (1, texts[5])]
    table = spark.createDataFrame(items, "item_id long, text string")
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    grams = defaultdict(set)
    for item, text in items:
        w = find(lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            grams[tuple(w[i : i + 10])].add(item)
    got, clean = by_id(contamination(docs, table)), 0
    for doc, text in texts.items():
        w, hit, found = find(lower(text)), set(), set()
        for n in {len(g) for g in grams}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in grams:
                    hit |= set(range(i, i + n))
                    found |= grams[tuple(w[i : i + n])]
        assert (got[doc].n_words, got[doc].n_hit, got[doc].items) == (len(w), len(hit), sorted(str(x) for x in found if x))
        clean += not hit
    left = decontaminate(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), table)
    assert left.columns == docs.columns and left.count() == clean
    cut = spark.createDataFrame([(1, "- Go, one two! three")], "doc_id int, text string")
    item = spark.createDataFrame([(1, "ONE two")], "item_id int, text string")
    assert [r.text for r in decontaminate(cut, item, remove="spans").collect()] == ["- Go, three"]


@pytest.mark.parametrize("block", [1, 50])
def test_contamination_in_blocks(spark, docs, texts, block):
    items = spark.createDataFrame([(1, texts[5]), (2, "ünï"), (3, texts[9])], "item_id long, text string")
    once = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = lambda df: sorted(df.collect(), key=lambda r: r.doc_id)
    assert rows(contamination(once, items, block=block)) == rows(contamination(once, items))


@pytest.mark.parametrize("batches, fanout", [(4, 4), (5, 2), (1, 2)])
def test_line_dedup(docs, texts, batches, fanout):
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    got = by_id(dedup_lines(docs, batches=batches, fanout=fanout))
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        assert (got[doc].text, got[doc].n_lines, got[doc].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert dedup_lines(docs.limit(0)).count() == 0


def test_line_dedup_keeps_columns_of_any_name(spark):
    names = ["_lines", "_kept", "lines", "Lines_", "stay", "dropped", "id", "at", "h1"]
    rows = [(i, "a line that three documents hold\nx", *range(len(names))) for i in range(3)]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id int, text string, " + ", ".join(f"{n} int" for n in names))).orderBy("doc_id")
    assert got.columns[2:-2] == names
    assert [tuple(r) for r in got.collect()] == [(i, "x" if i < 2 else rows[2][1], *range(len(names)), 2, int(i < 2)) for i in range(3)]


def test_line_runs_are_merged_in_levels(docs):
    runs = LineRuns(min_length=1, fanout=2)
    for part in range(3):
        runs.add(docs.where(F.col("doc_id") % 3 == part))
    assert [len(level) for level in runs.levels] == [1, 1]


def test_line_runs_are_not_shuffled(spark, docs):
    runs = LineRuns(min_length=1, fanout=9)
    for part in range(2):
        runs.add(docs.where(F.col("doc_id") % 3 == part))
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange")
    batch = docs.where(F.col("doc_id") % 3 == 2)
    assert shuffles(runs.compacted(runs.levels[0])) == 0
    assert shuffles(runs.joined(batch)) == shuffles(LineRuns(min_length=1).joined(batch)) > 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_near_duplicates(spark, docs, texts):
    prints = {doc: fingerprint((text or "").encode(), 3) for doc, text in texts.items()}
    root = {doc: doc for doc in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in texts):
            break
    got = by_id(near_duplicates(docs, shingle=3))
    assert {d: r.component_id for d, r in got.items()} == root
    assert {d: r.fingerprint % 2**64 for d, r in got.items()} == prints
    kept = drop_near_duplicates(docs, shingle=3)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*root.values(), None}


def test_fingerprints_may_differ_in_the_top_bit(spark):
    prints = [0b1011, 0b1001 - 2**63, 2**40 - 1]  # the first two differ in bits 63 and 1
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), radius=3).collect()
    assert [set(r) for r in links] == [set(prints[:2])]


def test_passages(spark, docs, texts):
    first, split = {}, {doc: (text or "").split() for doc, text in texts.items()}
    for doc, w in split.items():
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), doc)
    got = by_id(dedup_passages(docs, window=13))
    assert any(r.n_removed for r in got.values())
    for doc, w in split.items():
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < doc for j in range(i, i + 13)}
        assert (got[doc].text, got[doc].n_removed) == (" ".join(x for i, x in enumerate(w) if i not in gone), len(gone))


def test_packing_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = texts | {1000: "one  <|endoftext|> two<|endoftext|>\u2003<|endo", 1001: "\r\n \x85\u3000don't 12三 \u0301x\ufeff \U0001f600 "}
    rows = [(doc, text, "x", 1) for doc, text in texts.items()]
    rows = pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(1), capacity=64).collect()
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id][r.offset] = r.length
    for doc, text in texts.items():
        assert sum((ids for _, ids in sorted(pieces[doc].items())), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.01 * total / 64
    for windows in sequences.values():
        at = 0
        for offset, length in sorted(windows.items()):
            assert offset == at
            at += length
        assert at <= 64
    assert len(pack([40, 40, 40, 9], 64)) == 3  # no two of 40 fit together, though two windows could hold the sum


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 2_000_000 + "x", "a" + "\t" * 2_000_000])
def test_packing_of_long_blank_runs(spark, text):
    from tokenizers import Tokenizer
    import os

    want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    rows = pack_documents(spark.createDataFrame([(1, text, "x", 1)], SCHEMA)).orderBy("start").collect()
    assert b"".join(r.ids for r in rows) == np.array([*want, 1], "<u4").tobytes()


def test_sequences_are_nearly_full(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["tea", "rain", "window"], k=int(rng.lognormvariate(5, 1)))), "x", 1) for i in range(3000)]
    packed = pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(1)).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert max(r.n for r in packed) <= 2048 and sum(r.n for r in packed) > 0.99 * 2048 * len(packed)


def test_vector_search(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(80)] + [(i, [0.5] * 6) for i in range(80, 120)]
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, [float("inf")]), (None, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    want = []
    for q in range(0, 120, 20):
        ranked = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    assert sorted(tuple(r) for r in top_k(df, F.col("vec_id") % 20 == 0, k=5).collect()) == want


def test_vector_search_over_many_tiles_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BYTES", 200, raising=False)
    monkeypatch.setattr(vector_search, "BASE_BYTES", 800, raising=False)
    monkeypatch.setattr(vector_search, "PRODUCTS", 20, raising=False)
    whole = np.random.default_rng(4).integers(-9, 9, size=(200, 4))
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(whole)], "vec_id long, embedding array<double>")
    want = []
    for q in range(0, 200, 10):
        ranked = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    found = top_k(df, F.col("vec_id") % 10 == 0, k=5, scale=1)
    assert sorted(tuple(r) for r in found.collect()) == want
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_page_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='sidebar'>Ad ad</div>"
            "<article><h1>Tea &amp; rain</h1><p>It  rained<br>all day<p>Then <b>not</b>.</article>"
            "<div class='comments'><p>First!</p></div><footer>(c)</footer></body></html>")
    rows = [(1, "http://a.example/1", page), (2, None, page), (3, "http://a.example/3", None), (4, "http://a.example/4", "plain")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    text = "Tea & rain\nIt rained all day\nThen not."
    assert got == {1: text, 2: text, 3: "", 4: "plain"}


def test_licences():
    model = licenses.train(make_texts(seed=2)[5:])
    found = lambda text: model.classify(licenses.words(text))[0]
    assert found("Released under the MIT License.") == "MIT"
    assert found("This work is licensed under the GNU General Public License, version 3.") == "GPL-3.0"
    assert found("the version of the tea is free") == "none" and found("") == "none"


ARTICLE = "<h1>Tea</h1><p>It rained all day on the old town.</p><p>Then it did not, and we had tea.</p>"
SIDES = "<div class='sidebar'><p>Buy this</p></div><div class='comments'><p>First! And this is a long comment on all that was said above, and on more. " + "So it was. " * 20 + "</p></div>"


@pytest.mark.parametrize("page", [
    f"<div class='layout has-sidebar'><div class='post'>{ARTICLE}</div>{SIDES}</div>",
    f"<div class='site no-sidebar'>{ARTICLE}</div>",
    f"<div class='page sidebar-right'><article>{ARTICLE}</article>{SIDES}</div>",
    f"<article class='post comments-open'>{ARTICLE}</article>{SIDES}",
    f"<form id='page'><nav><a href='/'>Home</a></nav><div class='text'>{ARTICLE}</div>{SIDES}</form>",
    f"<div class='post'>{ARTICLE}</div>{SIDES}",
    f"<p><a href='/'>Town news</a></p><div class='notice'>{ARTICLE}</div>",
    "<div class='post w-1/2'><h1>Tea</h1><div class='intro'>It rained all day on the old town.</div>"
    f"<div class='body'><p>Then it did not, and we had tea.</p></div></div>{SIDES}<div class='more'><a href='/2'>Another story of rain</a></div>",
])
def test_page_text_in_wrappers(page):
    html = f"<html><body>{page}<footer>(c)</footer></body></html>"
    assert main_text(html, None) == "Tea\nIt rained all day on the old town.\nThen it did not, and we had tea."


@pytest.mark.parametrize("part, text", [
    ("<div class='entry-header'><h1>Tea</h1></div><p>It rained.</p>", "Tea\nIt rained."),
    ("<header><h1>Tea</h1></header><p>It rained.</p>", "Tea\nIt rained."),
    ("<p>It rained.</p><div class='section-header'><h2>Then</h2></div><p>It did not.</p>", "It rained.\nThen\nIt did not."),
    ("<p>It rained.</p><section class='social-history'><h2>Tea rooms</h2><p>They were full.</p></section>", "It rained.\nTea rooms\nThey were full."),
    ("<section class='related-work'><h2>Rain</h2><p>See above.</p></section><p>It rained.</p>", "Rain\nSee above.\nIt rained."),
    ("<p title=it's>One.</p><p>Two.</p><p>Three isn't.</p>", "One.\nTwo.\nThree isn't."),
    ("<p>One <img alt=\"5\" tall\"> two.</p><a title='a > b' href=x>Three</a>", "One two.\nThree"),
    ("<p>It rained.</p><div class='related'><h3>More</h3><a href='/2'>Another story of rain</a></div><div class='share'>Share</div>", "It rained."),
    ("<p>It rained.</p><div data-note='class=ad' class='text'>And rained.</div><div class='ad'><p>Buy tea</p></div>", "It rained.\nAnd rained."),
])
@pytest.mark.parametrize("wrapper", ["article", "main"])
def test_parts_of_an_article(part, text, wrapper):
    html = f"<html><body><nav><a href='/'>Home</a></nav><{wrapper}>{part}</{wrapper}>{SIDES}<footer>(c)</footer></body></html>"
    assert main_text(html, None) == text


def test_pages_of_a_host_decide_together(spark):
    """A page with little text beside a long teaser gets its text from where the host's other pages have theirs."""
    page = lambda story, teaser: f"<html><body><div class='story'><p>{story}</p></div><table><tr><td class='teaser'>{teaser}</td></tr></table></body></html>"
    odd = page("Closed today.", "Tomorrow we tell of the rain that fell on the town for a week.")
    rows = [(i, f"http://a.example/{i}", page("It rained all day on the old town, and on the new one. " * 9, "More")) for i in range(5)]
    rows += [(9, "http://a.example/9", odd), (10, "http://b.example/9", odd)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[9] == "Closed today." and "Tomorrow" in got[10]


WRAPPED = {
    "BSD": """
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
""",
    "MIT": """
# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
""",
    "GPL-3.0": """
// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU General Public License as published by
// the Free Software Foundation, either version 3 of the License, or
// (at your option) any later version.
""",
    "GPL-2.0": """
   This program is free software; you can redistribute it and/or
   modify it under the terms of the GNU General Public License
   as published by the Free Software Foundation; either version 2
   of the License, or (at your option) any later version.
""",
}


@pytest.mark.parametrize("family", WRAPPED)
@pytest.mark.parametrize("before", [0, 7, 30])
def test_wrapped_licences(family, before):
    model = licenses.train(make_texts(seed=2)[5:])
    lines = ["tea and rain on the window"] * before + WRAPPED[family].strip("\n").split("\n")
    found = model.notices([licenses.words(line) for line in lines])
    assert [name for _, name, _ in found if name != "unknown"] == [family]
    two = [licenses.words(x) for x in ("Released under the MIT License.", "Licensed under CC BY 4.0", "", "All rights reserved")]
    assert [(i, name) for i, name, _ in model.notices(two)] == [(0, "MIT"), (1, "CC-BY"), (3, "all rights reserved")]


def test_languages(spark):
    rng = random.Random(4)
    sound = {"a": ["ba", "na", "lo"], "b": ["sch", "tz", "ung"]}
    make = lambda lang: " ".join("".join(rng.choices(sound[lang], k=3)) for _ in range(12))
    rows = [(i, make(lang), lang) for i, lang in enumerate("ab" * 60)]
    df = spark.createDataFrame(rows + [(900, None, "a"), (901, "12 !", "b"), (902, "bana lolo", None)], "doc_id int, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify(df, language_id.fit(df.where("doc_id < 80 or doc_id >= 900"))).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[80:])
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "a"]


def test_languages_with_many_copies_are_learned(spark):
    copies = spark.range(20_000).select(F.lit("bana lolo").alias("text"), F.lit("a").alias("lang"))
    others = spark.createDataFrame([("schung tzung", "b"), ("lona bana", "a"), ("12 !", "c")], "text string, lang string")
    assert language_id.fit(copies.union(others), docs_per_language=2).languages == ["a", "b"]


def test_typical_stems_follow_from_the_labels():
    clean, toxic = Counter({"rain": 90, "tea": 50}), Counter({"rain": 9, "nitwit": 5, "tea": 4, "once": 1})
    assert list(toxicity.typical_stems(clean, toxic, 100, 10)) == ["nitwit"]
    assert toxicity.typical_stems(clean, Counter(), 100, 10) == {}


def test_toxicity_learns_from_a_bounded_sample(spark):
    texts = [("you nitwit " if i % 2 else "fine weather ") * (1 + 500 * (i > 90)) for i in range(100)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2 + [(None, "x"), (200, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] * 2 + [(200, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    seen = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "train", lambda texts, toxic: seen.append((texts, toxic.tolist())))
        for bounds in ({}, {"docs_per_label": 7}, {"max_bytes": 5000}):
            toxicity.fit(docs, labels, **bounds)
    assert seen[0] == (texts, [0, 1] * 50)
    assert sorted(seen[1][1]) in ([0] * 7 + [1] * 7, [0] * 7 + [1] * 6)  # the document without a text may be picked
    assert seen[2][0] == texts[:91]


def test_toxicity_on_held_out_documents(spark, sf_dir):
    """Labelled documents that the model has not seen: most toxic ones are found, few others."""
    folder = os.path.join(os.path.dirname(sf_dir), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = toxicity.fit(docs, labels.where(~held))
    found = toxicity.score(docs.join(labels.where(held), "doc_id", "left_semi"), model).join(labels, "doc_id").collect()
    rate = lambda label: np.mean([r.score >= 0.5 for r in found if r.toxic == label])
    assert rate(1) > 0.87 and rate(0) < 0.02


def test_toxicity():
    rng = random.Random(5)
    make = lambda *extra: " ".join(rng.sample([*(rng.choice(["tea", "rain", "window", "street", "paper"]) for _ in range(20)), *extra], 20 + len(extra)))
    bad = ["blockhead", "nitwit"]
    texts = [make(rng.choice(bad)) if i % 4 == 0 else make() for i in range(200)]
    model = toxicity.train(texts, np.array([int(i % 4 == 0) for i in range(200)]))
    new = [make("blockhead"), make("block*head"), make("nit.w.i.t"), make(), ""]
    got = model.probabilities(*toxicity.Sentences(model.landmarks)(new)) >= 0.5
    assert got.tolist() == [True, True, True, False, False]
