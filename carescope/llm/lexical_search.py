"""Ranked search for words, with bit-sliced Bloom signatures that leave few documents to score.

Documents of similar length share a tile.  Its signature is a bit matrix with one column for each document: a word sets
the bits of its column in a few rows, its slices.  Words that stand there twice, three, five or nine times set
further slices.  A query word's slices, joined by AND, are a bitmap of the documents that may hold it that often; it may name
too many documents, never too few.  Weighted sums of these bitmaps bound every document's score from above.

1. One pass over the texts writes the tiles and counts the documents that hold each query word.
2. The documents with the highest bounds are scored exactly.  The k-th best score of a query is its cutoff.
3. Every document whose bound reaches the cutoff is scored exactly too; all others are provably excluded.

Queries are taken in blocks of bounded size, and each block goes against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import small_side, work_table

#: Bytes of lower-cased text in which everything but letters, digits and non-ASCII characters is a blank.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of a text that are split into words at a time.
CHUNK = 1 << 20
#: Occurrences of a word that set slices of their own, and the most occurrences where the next level is not reached.
LEVELS = (1, 2, 3, 5, 9)
MOST = (1, 2, 4, 8, None)
#: Slices of a word at a level, and slices of a tile for each entry of its largest document.
HASHES = 7
SLICES = 16
#: Documents in a tile, bits in a tile of long documents, and entries that are gathered before they are dealt to tiles.
TILE = 1024
TILE_BITS = 1 << 25
GATHERED = 4_000_000
#: Words whose hashes are remembered.
REMEMBERED = 1_000_000
#: Bytes of query texts in a block.
QUERY_BYTES = 8 << 20
#: What a word adds to a score at most, as it occurs ever more often.
FULL = 1_000_000


def term_counts(text: bytes | None) -> Counter:
    """How often each word occurs in a text."""
    plain, counts, at = (text or b"").translate(PLAIN), Counter(), 0
    while at < len(plain):
        end = plain.find(b" ", at + CHUNK)
        end = len(plain) if end < 0 else end
        counts.update(plain[at:end].split())
        at = end
    return counts


class Hashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def slices_of(hashes: np.ndarray, level: int, count: int) -> np.ndarray:
    """The slices, among ``count``, of words at a level: one row for each word."""
    mixed = (hashes ^ np.uint64(0x9E3779B97F4A7C15 * level % 2**64)) * np.uint64(0xFF51AFD7ED558CCD)
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return ((mixed & np.uint64(2**32 - 1))[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(count)


def signature(entries: list[list[np.ndarray]]) -> np.ndarray:
    """Bit matrix (slices, documents / 8) of documents, each given as the hashes of its words at every level."""
    count = SLICES * max(1, *(sum(map(len, levels)) for levels in entries))
    bits = np.zeros((count, len(entries)), bool)
    for column, levels in enumerate(entries):
        for level, hashes in enumerate(levels):
            bits[slices_of(hashes, level, count), column] = True
    return np.packbits(bits, axis=1)


def length_norm(length, total_docs: int, total_terms: int):
    """Length of a document relative to the mean, in hundredths, damped to three quarters."""
    return 100 - 75 + (75 * length * total_docs) // max(1, total_terms)


def word_score(count, norm):
    """What ``count`` occurrences of a word add to a document's score for each unit of the word's weight."""
    return (1_000_000_000 * count) // (1000 * count + 8 * norm)


def bounds(bits: np.ndarray, norms: np.ndarray, hashes: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Upper bounds (queries, documents) of the scores of a tile; a query is the places of its words and their weights.

    Whole numbers keep them exact, and keep numpy from starting threads of its own beside Spark's tasks."""
    out, reached, before = np.zeros((len(queries), len(norms)), np.int64), np.uint8(255), 0
    for level, most in enumerate(MOST):
        reached = reached & np.bitwise_and.reduce(bits[slices_of(hashes, level, len(bits))], axis=1)
        present = np.unpackbits(reached, axis=1, count=len(norms))
        adds = word_score(most, norms) if most else np.full(len(norms), FULL)
        for i, (places, weights) in enumerate(queries):
            out[i] += (weights @ present[places]) * (adds - before)
        before = adds
    return out


def _index(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """Tiles (ids, lengths, bits) of ``docs`` (doc_id, text), with the places in ``words`` of the query words that occur in the
    tile and the number of documents that hold them (places, holders)."""
    place = {word: i for i, word in enumerate(words)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, gathered, size = Hashes(), [], 0

        def tile(part: list[tuple]) -> pa.RecordBatch:
            ids, lengths, entries, held = zip(*part)
            holders = Counter(p for places in held for p in places)
            columns = [ids, lengths, signature(entries).tobytes(), list(holders), list(holders.values())]
            return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types)], names)

        def flush() -> Iterator[pa.RecordBatch]:
            gathered.sort(key=lambda d: sum(map(len, d[2])))
            end = len(gathered)
            while end:  # a tile's largest document sets its number of slices
                largest = SLICES * max(1, sum(map(len, gathered[end - 1][2])))
                start = max(0, end - min(TILE, max(1, TILE_BITS // largest)))
                yield tile(gathered[start:end])
                end = start

        for batch in batches:
            types = [pa.list_(batch.column(0).type), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            for key, text in zip(batch.column(0), batch.column(1)):
                counts = term_counts(text.as_py())
                own = np.fromiter(map(hashes.__getitem__, counts), np.uint64, len(counts))
                often = np.fromiter(counts.values(), np.int64, len(counts))
                levels = [own[often >= level] for level in LEVELS]
                gathered.append((key.as_py(), int(often.sum()), levels, [place[w] for w in place.keys() & counts.keys()]))
                size += sum(map(len, levels))
                if len(hashes) > REMEMBERED:
                    hashes.clear()
                if size > GATHERED:
                    yield from flush()
                    gathered, size = [], 0
        yield from flush()

    names = ["ids", "lengths", "bits", "places", "holders"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"ids array<{kind}>, lengths array<long>, bits binary, places array<int>, holders array<long>"
    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(run, schema)


def _search(docs: DataFrame, items: list[tuple[object, Counter]], item_type: str, k: int) -> DataFrame:
    """The ``k`` best documents of each of ``items`` (id, word counts)."""
    words = sorted({word for _, counts in items for word in counts})
    place = {word: i for i, word in enumerate(words)}
    tiles = work_table(_index(docs, words), "signature-tiles")
    holding = F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + (x > 0).cast("long"))
    total = tiles.agg(F.sum(holding), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x))).first()
    n_docs, n_terms = total[0] or 0, total[1] or 0
    held = tiles.select(F.explode(F.arrays_zip("places", "holders")).alias("h")).groupBy("h.places").agg(F.sum("h.holders").alias("df"))
    df = dict(held.collect())  # at most one row for each query word
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df.get(i, 0) + 1))) for i in range(len(words))], np.int64)
    queries = []
    for _, counts in items:
        places = np.array([place[w] for w in counts], np.int64)
        queries.append((places, weight[places] * np.array(list(counts.values()), np.int64)))
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def tile_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in batches:
            for i in range(len(batch)):
                ids, lengths = (batch.column(c).slice(i, 1).flatten() for c in (0, 1))
                norms = length_norm(lengths.to_numpy(), n_docs, n_terms)
                bits = np.frombuffer(batch.column(2)[i].as_py(), np.uint8).reshape(-1, -(-len(ids) // 8))
                yield ids, bounds(bits, norms, hashes, queries)

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The documents of the partition with the ``k`` highest bounds for each query."""
        kept = None
        for ids, upper in tile_bounds(batches):
            at = np.tile(np.arange(len(ids)), (len(queries), 1))
            if kept:  # ids of any type are kept in one array, and bounds refer to their places
                ids = pa.concat_arrays([kept[0], ids])
                upper = np.hstack([kept[1], upper])
                at = np.hstack([kept[2], at + len(kept[0])])
            top = np.argsort(-upper, axis=1, kind="stable")[:, :k]
            upper, at = np.take_along_axis(upper, top, 1), np.take_along_axis(at, top, 1)
            used, places = np.unique(at, return_inverse=True)
            kept = ids.take(pa.array(used)), upper, places.reshape(at.shape)
        if kept:
            query = np.repeat(np.arange(len(queries), dtype=np.int32), kept[1].shape[1])
            columns = [kept[0].take(pa.array(kept[2].ravel())), pa.array(query), pa.array(kept[1].ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "query", "bound"])

    best = Window.partitionBy("query").orderBy(F.desc("bound"), "id")
    first = tiles.select("ids", "lengths", "bits").mapInArrow(highest, f"id {kind}, query int, bound long").where("bound > 0")
    first = first.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k).groupBy("id").agg(F.collect_set("query").alias("queries"))

    def score(pairs: DataFrame) -> DataFrame:
        """(doc_id, query, score) of every document in ``pairs`` (id, queries)."""
        pairs = small_side(work_table(pairs, "search-candidates"))
        texts = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, numbers, scores = [], [], []
                for row in range(len(batch)):
                    counts = term_counts(batch.column(1)[row].as_py())
                    norm = length_norm(counts.total(), n_docs, n_terms)
                    often = np.zeros(len(words), np.int64)
                    for word in place.keys() & counts.keys():
                        often[place[word]] = counts[word]
                    adds = word_score(often, norm)
                    for q in batch.column(2)[row].as_py():
                        places, weights = queries[q]
                        rows.append(row)
                        numbers.append(q)
                        scores.append(int(weights @ adds[places]))
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(scores, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "query", "score"])

        found = texts.join(pairs, F.col("doc_id") == F.col("id")).select("doc_id", "text", "queries")
        return found.mapInArrow(run, f"doc_id {kind}, query int, score long").where("score > 0")

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = score(first).withColumn("rank", rank).where(F.col("rank") == k)
    cutoffs = {r["query"]: r["score"] for r in ranked.select("query", "score").collect()}  # at most one row for each query
    cutoff = np.array([cutoffs.get(q, 1) for q in range(len(queries))])[:, None]

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The documents that reach the cutoff of any query, with these queries."""
        for ids, upper in tile_bounds(batches):
            reach = (upper >= cutoff).T
            rows = np.flatnonzero(reach.any(axis=1))
            numbers = [np.flatnonzero(reach[i]).astype(np.int32) for i in rows]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(numbers, pa.list_(pa.int32()))], ["id", "queries"])

    pairs = tiles.select("ids", "lengths", "bits").mapInArrow(reaching, f"id {kind}, queries array<int>")
    pairs = pairs.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("queries"))).alias("queries"))
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], f"number int, item_id {item_type}")
    found = score(pairs).withColumn("rank", rank).where(F.col("rank") <= k)
    return found.join(F.broadcast(names), F.col("query") == F.col("number")).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents of ``docs`` (doc_id, text) that score highest for each of ``items`` (item_id, text).

    Equal scores go by ``doc_id``; documents that share no word with an item are not ranked.  A null text has no words.
    Texts of items that share an id are one item, copies of a text once.  Documents that share an id are ranked each.  Rows
    without an id take no part.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    kind = items.schema["item_id"].dataType.simpleString()
    text = F.array_join(F.sort_array(F.collect_set(F.col("text").cast("string"))), " ")
    whole = work_table(items.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(text.alias("text")), "search-items")
    blocks = -(-(whole.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES)
    found = []
    for block in range(blocks):
        part = whole.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        asked = [(r["item_id"], counts) for r in part if (counts := term_counts(r["text"].encode()))]
        if asked:
            found.append(_search(docs, asked, kind, k))
    if not found:
        empty = f"item_id {kind}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"
        return docs.sparkSession.createDataFrame([], empty)
    return reduce(DataFrame.union, found)


#: The same ranking in SQL, with the ten best documents of each item.
RANKED_DOCUMENTS_SQL = r"""
WITH letters AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS upper, 'abcdefghijklmnopqrstuvwxyz' AS lower),
d AS (SELECT doc_id, unnest(regexp_extract_all(translate(text, upper, lower), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term FROM documents, letters),
i AS (SELECT item_id, unnest(regexp_extract_all(translate(text, upper, lower), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term FROM benchmark, letters),
tf AS (SELECT doc_id, term, count(*) AS tf FROM d GROUP BY ALL),
n AS (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n FROM tf GROUP BY 1),
total AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM n),
w AS (SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM tf, total GROUP BY term, docs),
m AS (SELECT doc_id, 100 - 75 + (75 * n * docs) // terms AS m FROM n, total),
scored AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m))) AS BIGINT) AS score
  FROM i JOIN tf USING (term) JOIN w USING (term) JOIN m USING (doc_id) GROUP BY ALL HAVING score > 0)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scored QUALIFY rank <= 10
"""
