"""Find passages of evaluation benchmarks in training documents, and remove them.

The word n-grams of the benchmark items form a hash set that is broadcast.  Every document is scanned once:
each of its word windows probes the set, and the probe's key comparison verifies the hit word for word.
Only hits leave the scan, so a passage that a third of all documents share costs no more than any other.  Very long texts
are scanned in blocks that overlap by the longest benchmark window, so memory does not grow with the number of their windows.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.  A null or empty
text has no words.  Rows that share a ``doc_id`` count as one document, and so do rows without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_lower, small_side, work_table

#: What separates words of lower-cased text: every ASCII character but digits and small letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Characters of a block of a very long text.
BLOCK = 1 << 20
#: A word of original text with what follows it, and what may precede the first word.
WORD_AND_GAP = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
LEADING_GAP = r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _blocks(docs: DataFrame, longest: int, block: int) -> DataFrame:
    """(doc_id, before, own, words): the words of each text, those of long texts in blocks.

    Windows may start at the first ``own`` words of a block, which ``before`` words of the text precede.  The words that
    follow them reach as far as any window of at most ``longest`` characters."""
    plain = F.regexp_replace(F.concat(F.lit(" "), ascii_lower(F.col("text")), F.lit(" ")), SEPARATORS, " ")
    starts = F.sequence(F.lit(0), F.floor((F.char_length("plain") - 1) / block).cast("int"))
    blanks = lambda text: F.char_length(text) - F.char_length(F.replace(text, F.lit(" ")))
    cut = F.transform(starts, lambda i: F.substring("plain", i * block + 1, F.lit(block + longest + 2)))
    long = F.char_length("text") > block
    texts = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", F.when(long, plain).alias("plain"), F.when(~long, F.col("text")).alias("text"))
        .select("doc_id", F.when(F.col("plain").isNull(), F.array("text")).otherwise(cut).alias("blocks"), F.col("plain").isNotNull().alias("long"))
    )
    starting = F.transform("blocks", lambda b: F.when(F.col("long"), blanks(F.left(b, F.lit(block)))).otherwise(0))
    rows = texts.select("doc_id", "long", starting.alias("starting"), F.posexplode("blocks").alias("nth", "block"))
    inner = F.split("block", " ")  # the first and the last part are cut words, or empty
    found = rows.select(
        "doc_id",
        F.aggregate(F.slice("starting", 1, F.col("nth")), F.lit(0), lambda n, x: n + x).alias("before"),
        F.when(F.col("long"), F.get("starting", F.col("nth"))).alias("starting"),
        F.when(F.col("long"), F.slice(inner, 2, F.greatest(F.lit(0), F.size(inner) - 2))).otherwise(words(F.col("block"))).alias("words"),
    )
    own = F.least(F.coalesce("starting", F.size("words")), F.size("words"))
    return found.select("doc_id", "before", own.alias("own"), "words")


def _windows(size: int) -> Column:
    """Structs (start, size, gram), one for each window of ``size`` words that starts in a block."""
    last = F.least(F.col("own"), F.size("words") - F.lit(size - 1))
    grams = F.transform(
        F.sequence(F.lit(1), last),
        lambda i: F.struct(
            (F.col("before") + i).alias("start"),
            F.lit(size).alias("size"),
            F.array_join(F.slice("words", i, size), " ").alias("gram"),
        ),
    )
    return F.when(last >= 1, grams).otherwise(F.array().cast("array<struct<start:int,size:int,gram:string>>"))


def benchmark_grams(items: DataFrame, window: int = 10) -> DataFrame:
    """Distinct windows of the items' words: ``gram``, ``size`` and the ``items`` that hold it.

    An item with fewer than ``window`` words is one window; an item without words has none.
    """
    size = F.least(F.size("words"), F.lit(window))
    grams = F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda i: F.array_join(F.slice("words", i, size), " ")
    )
    return (
        items.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item", size.alias("size"), F.explode(grams).alias("gram"))
        .groupBy("gram", "size")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, block: int = BLOCK) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any benchmark window), ``spans`` (sorted
    word ranges of the hits, first word 1, end exclusive) and ``items`` (sorted ids of the items hit).

    Items without an id still mark words, but are not listed.
    """
    grams = work_table(benchmark_grams(items, window), "benchmark-grams")
    sizes = [r["size"] for r in grams.select("size").distinct().collect()]  # at most `window` values
    longest = grams.agg(F.max(F.char_length("gram"))).first()[0] or 0
    total = F.array(F.struct(F.lit(0).alias("start"), (F.col("before") + F.col("own")).alias("size"), F.lit(None).cast("string").alias("gram")))
    probes = _blocks(docs, longest, block).select(
        "doc_id", F.explode(F.concat(total, *[_windows(n) for n in sizes])).alias("w")
    )
    hits = (
        probes.select("doc_id", "w.*")
        .join(small_side(grams.select("gram", "items")), "gram", "left")
        .where((F.col("start") == 0) | F.col("items").isNotNull())
    )
    span = F.struct(F.col("start").alias("start"), (F.col("start") + F.col("size")).alias("end"))
    by_doc = hits.groupBy("doc_id").agg(
        F.max(F.when(F.col("start") == 0, F.col("size"))).cast("long").alias("n_words"),
        F.sort_array(F.collect_set(F.when(F.col("start") > 0, span))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["end"]))).alias("n"),
            F.greatest(a["end"], s["end"]).alias("end"),
        ),
        lambda a: a["n"].cast("long"),
    )
    return by_doc.select("doc_id", "n_words", covered.alias("n_hit"), "spans", "items")


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    ``remove="documents"`` drops every document with a hit; ``remove="spans"`` keeps all documents and cuts
    the words hit, with the punctuation and white space after them, out of their texts.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    found = contamination(docs, items, window).where("n_hit > 0").select(F.col("doc_id").alias("id"), "spans")
    found = work_table(found, "contaminated")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.id"))
    if remove == "documents":
        return docs.alias("d").join(small_side(found.select("id")).alias("f"), same, "left_anti")
    text = F.col("d.text")
    pieces = F.regexp_extract_all(text, F.lit(WORD_AND_GAP), F.lit(0))
    hit = F.flatten(F.transform("f.spans", lambda s: F.sequence(s["start"], s["end"] - 1)))
    left = F.array_except(F.sequence(F.lit(1), F.size(pieces)), hit)
    cut = F.concat(F.regexp_extract(text, LEADING_GAP, 0), F.array_join(F.transform(left, lambda i: F.get(pieces, i - 1)), ""))
    new = F.when(F.col("f.spans").isNull(), text).otherwise(cut).alias("text")
    return docs.alias("d").join(found.alias("f"), same, "left").select(*[new if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
