"""Lexical search and phrase mining against their SQL.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np
import pytest

from carescope.llm import lexical_search, phrases
from carescope.llm.lexical_search import RANKED_DOCUMENTS_SQL, rank_documents
from carescope.llm.phrases import PHRASES_SQL, mine_phrases, sorted_counts

DOCUMENTS = "doc_id long, text string, lang string, id string, score int"  # with columns named like the operators' own


def make_rows(seed):
    rng = random.Random(seed)
    words = ["the", "of", "Tea", "rainé", "X1", "in-to", *("".join(rng.choices("abcde", k=4)) for _ in range(60))]
    texts = [None, "", " .,\n", "the", "tea " * 400, "a,b;" * 20]
    for n in range(150):
        texts.append(" ".join(rng.choice(words[: rng.choice((6, 66))]) + rng.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(rng.randint(1, 150))))
    texts += texts[20:24] * 40
    return [(i, t, rng.choice(["x", "x", "y", None]), "clash", 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("texts")
    items = [(1, "Tea in the rainé"), (2, None), (3, "- ."), (4, "nowhere"), (5, "the the of"), (6, make_rows(1)[9][1])]
    docs = spark.createDataFrame(make_rows(1), DOCUMENTS).repartition(4)
    docs.write.parquet(str(folder / "documents"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(folder / "benchmark"))
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder / name}/*.parquet')")
    return spark.read.parquet(str(folder / "documents")), spark.read.parquet(str(folder / "benchmark")), con


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("tile, query_bytes", [(1024, 8 << 20), (8, 200)])
def test_ranked_documents(made_up, monkeypatch, tile, query_bytes):
    docs, items, con = made_up
    monkeypatch.setattr(lexical_search, "TILE", tile)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    assert rows_of(rank_documents(docs, items)) == sorted(con.execute(RANKED_DOCUMENTS_SQL).fetchall())


def test_search_of_repeated_and_empty_rows(made_up):
    docs, items, _ = made_up
    one = rows_of(rank_documents(docs, items.where("item_id = 1")))
    assert rows_of(rank_documents(docs, items.where("item_id = 1").union(items.where("item_id = 1")))) == one
    assert rank_documents(docs.limit(0), items).count() == 0 and rank_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("known_words", [1000, 3])
def test_phrases(made_up, monkeypatch, known_words):
    docs, _, con = made_up
    monkeypatch.setattr(phrases, "GATHERED", 2000)
    want = sorted(con.execute(PHRASES_SQL).fetchall())
    assert {len(r[2].split()) for r in want} >= {2, 5}
    assert rows_of(mine_phrases(docs, known_words=known_words)) == want
    assert mine_phrases(docs.limit(0)).count() == 0


def test_phrases_across_ranges():
    """A phrase that two ranges share is reported by both, however rare it is in each."""
    runs = np.array(sorted([1, 2, 3 + i % 3, 0, 0] for i in range(60)))
    first, second = (dict((tuple(p), n) for p, n in sorted_counts(part, np.ones(30, int), 50)) for part in (runs[:30], runs[30:]))
    assert first[1, 2] + second[1, 2] == 60 and first[1, 2, 4] + second[1, 2, 4] == 20


def test_given_tables(spark, sf_dir):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, name + '.parquet')}')")
    docs, items = (spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")) for name in ("documents", "benchmark"))
    assert rows_of(rank_documents(docs, items)) == sorted(con.execute(RANKED_DOCUMENTS_SQL).fetchall())
