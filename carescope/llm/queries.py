"""The corpus operators applied to whole tables of a folder, with digests of what they return.

Each function takes a Spark session and the folder that holds one Parquet file or folder per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chat_format import format_chats, read_back
from .common import read
from .decontamination import contamination
from .html_text import extract_text
from .language_id import fit, identify
from .lexical_search import rank_documents
from .licenses import fit as fit_licenses
from .licenses import scan
from .line_dedup import dedup_lines
from .packing import pack_documents
from .phrases import mine_phrases
from .simhash import near_duplicates
from .substring_dedup import dedup_passages
from .toxicity import fit as fit_toxicity
from .toxicity import score
from .vector_search import top_k


def held_out():
    """A fifth of all documents, by a checksum of the id, is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a 10-word passage of a benchmark item, and the items concerned."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines, those dropped as repeated elsewhere, and a digest of the text left."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs, min_length=20, min_docs=3).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint over 3-word shingles and its group of near duplicates (3 bits at most)."""
    found = near_duplicates(read(spark, folder, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2,048 tokens, each with a checksum of its ids."""
    pieces = pack_documents(read(spark, folder, "documents"), capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat 13 or more words in a row of an earlier one, and a digest of the rest."""
    found = dedup_passages(read(spark, folder, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from the labelled documents that are not held out."""
    docs = read(spark, folder, "documents")
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by integer inner product."""
    return top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled documents that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs.where(~held_out()), read(spark, folder, "labels").where(~held_out()))
    found = score(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that each document names, how many of its paragraphs do, and the surest probability."""
    docs = read(spark, folder, "documents")
    found = scan(docs, fit_licenses(docs))
    return found.select(
        "doc_id",
        F.sort_array(F.array_distinct("notices.licence")).alias("licences"),
        F.size("notices").cast("long").alias("n_notices"),
        F.array_max("notices.probability").alias("score"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of the conversations in ``turns`` and of the replies to be learned, both read back from the training examples."""
    found = read_back(format_chats(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, ranked by the words they share."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=10)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most, among those that occur 100 times."""
    return mine_phrases(read(spark, folder, "documents"), min_count=100, absorb=100, k=2000)
