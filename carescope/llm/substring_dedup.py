"""Remove passages that repeat an earlier document, word for word.

A passage of ``window`` words in a row holds, wherever it starts, one whole block of ``(window + 1) // 2`` words
that begins at a multiple of that length.  So only those fixed blocks are indexed, and every rolling window of the
same length probes them.  Where a probe meets a block of another document, both places are extended: the full
windows around them are compared with all others found that way, and those that also start in a document with a
smaller ``doc_id`` are repeats.  Overlapping repeats join to maximal ones, which are cut out.

Both comparisons deal hashes out by value.  What a source block of documents can settle itself is settled there,
and a value shared by many documents leaves it once, so a passage that a third of all documents share never
gathers in one task.  Windows are compared by a 64-bit hash and the partition that a second hash deals them to.

Words are runs without ASCII white space, compared as they are.  ``doc_id`` must be an integer; rows that share
one are taken for copies.  Rows without an id, and null texts, neither lose words nor make others lose any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import small_side, work_table

#: Words that a task compares at once before it deals out the rest.
BLOCK_WORDS = 1_000_000
#: Bytes of text whose hashes one partition compares.
PARTITION_BYTES = 16 << 20
MULTIPLIERS = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F  # odd 64-bit numbers without a pattern

Judge = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def rolling(hashes: np.ndarray, width: int, multiplier: int) -> np.ndarray:
    """Hash of the ``width`` values from each position on; the last ones are cut short and mean nothing."""
    total, factor = hashes.copy(), np.uint64(multiplier)
    for i in range(1, width):
        total *= factor
        total[:-i] += hashes[i:]
    total ^= total >> np.uint64(32)
    total *= factor
    return total ^ (total >> np.uint64(29))


def meets_block(width: int) -> Judge:
    """Marks equal hashes of several documents if one of them is a fixed block; one such block stands for all."""

    def judge(order: np.ndarray, starts: np.ndarray, docs: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(starts, append=len(order))
        found, fixed = docs[order], at[order] % width == 0
        hit = np.logical_or.reduceat(fixed, starts) & (np.minimum.reduceat(found, starts) < np.maximum.reduceat(found, starts))
        marked = np.repeat(hit, sizes)
        place = np.where(fixed, np.arange(len(order)), len(order))
        stands = np.minimum.reduceat(place, starts)[hit]
        sent = ~marked
        sent[stands] = True
        return marked, sent

    return judge


def in_earlier(order: np.ndarray, starts: np.ndarray, docs: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks hashes that a smaller ``doc_id`` has too."""
    found = docs[order]
    marked = found > np.repeat(np.minimum.reduceat(found, starts), np.diff(starts, append=len(order)))
    return marked, ~marked


def _judged(judge: Judge, hashes: np.ndarray, docs: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``judge`` for every entry, in the entries' own order."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    out = np.empty((2, len(order)), bool)
    out[0, order], out[1, order] = judge(order, starts, docs, at)
    return out[0], out[1]


def _runs(docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    return docs[starts], np.diff(starts, append=len(docs)).astype(np.int32)


def compare(source: DataFrame, width: int, judge: Judge, partitions: int, kind: type, least: int) -> DataFrame:
    """Places whose rolling hash ``judge`` marks over all documents, packed by the partition of their document:
    rows (to, docs, counts, at) with documents, how many places each has, and the places as 32-bit numbers.

    ``source`` has doc_id, text, and the word ranges to look at (flat start, end pairs; null for all of a text).
    ``kind`` is the number type that carries a hash; texts with fewer than ``least`` words are left out.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        parts, size = [], 0
        for batch in batches:
            for doc, text, ranges in zip(*batch.columns):
                words = text.as_py().split()
                if len(words) < least:
                    continue
                spans = ranges.as_py() or [0, len(words)]
                for start, end in zip(spans[::2], spans[1::2]):
                    hashes = word_hashes(words[max(0, start) : end + width - 1])
                    n = len(hashes) - width + 1
                    if n > 0:
                        parts.append((doc.as_py(), max(0, start), n, hashes))
                        size += len(hashes)
                if size >= BLOCK_WORDS:
                    yield joined(parts)
                    parts, size = [], 0
        if parts:
            yield joined(parts)

    def joined(parts: list[tuple]) -> tuple[np.ndarray, ...]:
        hashes = np.concatenate([p[3] for p in parts])
        first = np.cumsum([0, *(len(p[3]) for p in parts[:-1])])
        counts = np.array([p[2] for p in parts])
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        pick = np.repeat(first, counts) + step
        docs = np.repeat(np.array([p[0] for p in parts], np.int64), counts)
        at = (np.repeat(np.array([p[1] for p in parts]), counts) + step).astype(np.uint32)
        return docs, at, rolling(hashes, width, MULTIPLIERS[0])[pick], rolling(hashes, width, MULTIPLIERS[1])[pick]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for docs, at, hashes, second in blocks(batches):
            marked, sent = _judged(judge, hashes, docs, at)
            asked = np.flatnonzero(sent)
            to = (second[asked] % np.uint64(partitions)).astype(np.int32)
            order = np.argsort(to, kind="stable")
            bounds = np.searchsorted(to[order], np.arange(partitions + 1))
            rows = []
            for part, (a, b) in enumerate(zip(bounds, bounds[1:])):
                if a < b:
                    pick = asked[order[a:b]]
                    ids, counts = _runs(docs[pick])
                    rows.append((part, ids.tobytes(), counts.tobytes(), at[pick].tobytes(), hashes[pick].astype(kind).tobytes()))
            if marked.any():
                ids, counts = _runs(docs[marked])
                turn += 1
                rows.append((turn % partitions, ids.tobytes(), counts.tobytes(), at[marked].tobytes(), None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, found = [], []
        for batch in batches:
            for row in zip(*batch.columns[1:]):
                ids, counts, at, hashes = (x.as_py() for x in row)
                docs = np.repeat(np.frombuffer(ids, np.int64), np.frombuffer(counts, np.int32))
                at = np.frombuffer(at, np.uint32)
                if hashes is None:
                    found.append((docs, at))
                else:
                    parts.append((docs, at, np.frombuffer(hashes, kind)))
        if parts:
            docs, at, hashes = map(np.concatenate, zip(*parts))
            parts.clear()
            marked, _ = _judged(judge, hashes, docs, at)
            found.append((docs[marked], at[marked]))
        if found:
            docs, at = map(np.concatenate, zip(*found))
            to = (docs.view(np.uint64) * np.uint64(MULTIPLIERS[0]) >> np.uint64(32)) % np.uint64(partitions)
            order = np.lexsort((docs, to))
            docs, at, to = docs[order], at[order], to[order]
            rows = []
            for part in np.unique(to):
                pick = slice(*np.searchsorted(to, [part, part + 1]))
                ids, counts = _runs(docs[pick])
                rows.append((int(part), ids.tobytes(), counts.tobytes(), at[pick].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names[:-1])

    names = ["to", "docs", "counts", "at", "hashes"]
    types = [pa.int32(), *[pa.binary()] * 4]
    packed = "to int, docs binary, counts binary, at binary"
    dealt = source.mapInArrow(deal, packed + ", hashes binary").repartitionById(partitions, F.col("to"))
    return dealt.mapInArrow(settle, packed).repartitionById(partitions, F.col("to"))


def ranges(places: DataFrame, before: int, after: int) -> DataFrame:
    """Per document the union of [place - before, place + after) as flat start, end pairs: (id, ranges)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[np.frombuffer(x.as_py(), t) for x, t in zip(row, kinds)] for batch in batches for row in zip(*batch.columns[1:])]
        if not rows:
            return
        docs = np.concatenate([np.repeat(ids, counts) for ids, counts, _ in rows])
        at = np.concatenate([r[2] for r in rows]).astype(np.int64)
        order = np.lexsort((at, docs))
        docs, at = docs[order], at[order]
        new_doc = docs[1:] != docs[:-1]
        cut = np.flatnonzero(new_doc | (at[1:] - before > at[:-1] + after))
        firsts = np.append(0, cut + 1)
        pairs = np.stack([np.maximum(0, at[firsts] - before), at[np.append(cut, len(at) - 1)] + after], axis=1)
        ids, counts = _runs(docs[firsts])
        offsets = pa.array(np.append(0, 2 * np.cumsum(counts)).astype(np.int32))
        found = pa.ListArray.from_arrays(offsets, pa.array(pairs.ravel().astype(np.int32)))
        yield pa.RecordBatch.from_arrays([pa.array(ids), found], ["id", "ranges"])

    kinds = np.int64, np.int32, np.uint32
    return small_side(work_table(places.mapInArrow(run, "id long, ranges array<int>"), "passages"))


def dedup_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text`` (the words left, joined by one blank), ``n_words``, ``n_removed``.

    A word goes if any ``window`` words in a row that cover it also stand in a document with a smaller id.
    """
    block = (window + 1) // 2
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    known = texts.where("doc_id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PARTITION_BYTES))

    everywhere = known.withColumn("ranges", F.lit(None).cast("array<int>"))
    probes = compare(everywhere, block, meets_block(block), partitions, np.uint32, window)
    near = ranges(probes, window - block, 1)
    around = known.join(near, F.col("doc_id") == F.col("id")).select("doc_id", "text", "ranges")
    repeats = ranges(compare(around, window, in_earlier, partitions, np.uint64, window), 0, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words, spans = text.as_py().split(), spans.as_py() or []
                ends = [0, *spans, len(words)]
                left = [w for start, end in zip(ends[::2], ends[1::2]) for w in words[start:end]]
                rows.append((b" ".join(left).decode(), len(words), len(words) - len(left)))
            columns = zip(*rows) if rows else ((), (), ())
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "text", "n_words", "n_removed"])

    marked = texts.join(repeats, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "ranges")
    return marked.mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
