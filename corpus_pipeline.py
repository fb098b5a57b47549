"""Clean a crawled corpus and pack it into training sequences.

``STAGES`` lists the steps; each takes ``(spark, docs, folder)`` and returns what it keeps.  ``run`` applies
them to the ``documents`` of a folder, writing each step's result as Parquet for the next one to read, so a
lost executor never sets the run back by more than a step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carescope.llm.common import read, work_table
from carescope.llm.decontamination import decontaminate
from carescope.llm.language_id import UNDETERMINED, fit, identify
from carescope.llm.line_dedup import dedup_lines
from carescope.llm.packing import pack_documents
from carescope.llm.simhash import drop_near_duplicates


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without a letter.

    Documents without any language label give no model to tell languages by; then too, those with a letter stay."""
    model = fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines of 20 characters or more that three documents hold, but for one of them, and count ``n_chars`` anew."""
    kept = dedup_lines(docs, min_length=20, min_docs=3)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints over 3-word shingles differ in 3 bits at most."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a 10-word passage of a benchmark item."""
    return decontaminate(docs, read(spark, folder, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("language ID", drop_unknown_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the cleaned ``documents`` of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = work_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
