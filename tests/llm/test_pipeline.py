"""The corpus pipeline from documents to sequences, and the operators on empty tables.  All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carescope.llm import common, language_id, licenses, toxicity
from carescope.llm.decontamination import contamination, decontaminate
from carescope.llm.html_text import extract_text
from carescope.llm.line_dedup import dedup_lines
from carescope.llm.packing import pack_documents
from carescope.llm.simhash import drop_near_duplicates, near_duplicates
from carescope.llm.substring_dedup import dedup_passages
from carescope.llm.vector_search import top_k

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    sentence = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n))
    passage, footer = sentence(12), "this line stands under every page"
    texts = {i: sentence(80) + "\n" + footer for i in range(20)}
    texts |= {20: texts[3], 21: sentence(20) + " " + passage + " " + sentence(20) + "\n" + footer, 22: "12 34 !", 23: None, 24: ""}
    rows = [(i, t, "x", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", passage.upper())], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = common.work_table(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert kept[0].keys() == set(range(22))
    assert [i for i, t in kept[1].items() if footer in t] == [21]
    assert kept[2].keys() == set(range(20)) | {21}
    assert kept[3].keys() == set(range(20))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == kept[3].keys()


def test_documents_without_language_labels_stay(spark, tmp_path):
    rows = [(1, "tea and rain", None, "web", 12), (2, "12 34 !", None, "web", 7), (3, None, None, "web", 0), (4, "\u96e8", None, "web", 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    items = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        contamination(docs, items), decontaminate(docs, items), decontaminate(docs, items, remove="spans"),
        dedup_lines(docs), near_duplicates(docs), drop_near_duplicates(docs), dedup_passages(docs), pack_documents(docs),
        extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
        licenses.scan(docs, licenses.fit(docs)), language_id.identify(docs, language_id.fit(docs)),
        toxicity.score(docs, toxicity.fit(docs, labels)),
        top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0),
    ]
    assert [r.count() for r in results] == [0] * len(results)


@pytest.mark.parametrize("limit, hinted", [(common.BROADCAST_BYTES, True), (1000, False)])
def test_broadcast_depends_on_bytes(spark, limit, hinted):
    table = spark.createDataFrame([(1, "x" * 600, [1] * 100), (2, None, None)], "a int, b string, c array<int>")
    plan = common.small_side(table, limit)._jdf.queryExecution().analyzed().toString()
    assert ("strategy=broadcast" in plan) == hinted
