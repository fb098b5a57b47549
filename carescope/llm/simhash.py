"""Near-duplicate documents by SimHash fingerprints within a small bit distance.

Fingerprints are compared exactly, tile against tile, with exclusive-or and bit counts.  A tile holds
fingerprints whose four 16-bit parts have the same bit counts.  Two fingerprints differ in at least as many bits
as the bit counts of their parts do in sum, so tile pairs beyond the radius are skipped unseen; the tiles left
are found by an equality join.  Equal fingerprints are one entry, so exact copies cost nothing here, and a pair
of tiles returns a spanning forest of its links instead of all of them: large groups stay small.

Words are runs without ASCII white space, with A-Z lower-cased; shingles are consecutive words joined by a blank,
repeats included.  A text with fewer words than a shingle is one shingle; one without words, or a null text, has
fingerprint zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import small_side, work_table
from .components import components

SEED = 42
#: Words of a document whose bit votes are counted at once.
BLOCK_WORDS = 65_536
#: The most fingerprints in a tile.
TILE = 2_048
PARTS = 4


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text: bit i is set if over half of the shingle hashes have it set."""
    words = (text or b"").lower().split()  # bytes methods know ASCII only
    if not words:
        return 0
    width = min(shingle, len(words))
    votes, n = np.zeros(64, np.int64), len(words) - width + 1
    for at in range(0, n, BLOCK_WORDS):
        block = words[at : min(at + BLOCK_WORDS, n) + width - 1]
        grams = map(b" ".join, zip(*(block[i:] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """(doc_id, fingerprint as signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def spanning_forest(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what fingerprints of ``a`` and ``b`` within ``radius`` bits connect, at most one a node."""
    # Unsigned, as the bits of a negative number would be counted in its absolute value.
    near = np.bitwise_count(a.view(np.uint64)[:, None] ^ b.view(np.uint64)[None, :]) <= radius
    rows, cols = np.nonzero(near)
    if not len(rows):
        return a[:0], a[:0]
    nodes, ends = np.unique(np.concatenate([a[rows], b[cols]]), return_inverse=True)
    x, y = ends[: len(rows)], ends[len(rows) :]
    root = np.arange(len(nodes))
    while True:  # the smallest root of both ends, then the root's root, until nothing changes
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def near_links(found: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits of each other."""
    mask = (1 << 16) - 1
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(mask))) for i in range(PARTS)]
    cell = sum((c * F.lit(32**i) for i, c in enumerate(counts)), F.lit(0)).cast("int")
    prints = found.select("fingerprint", cell.alias("cell"))
    sizes = small_side(work_table(prints.groupBy("cell").agg(F.count("*").alias("n")), "tile-sizes"))  # at most 17**4 rows
    tiles = (
        prints.join(sizes, "cell")
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("n") / TILE)).cast("int"))
        .groupBy("cell", "tile")
        .agg(F.collect_list("fingerprint").alias("prints"))
    )
    tiles = work_table(tiles, "fingerprint-tiles")
    # Each pair of cells is met once: from the cell that comes first by the sign of the first difference.
    steps = [d for d in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, d)) <= radius and d >= (0,) * PARTS]
    away = F.array(*[F.struct(*[F.lit(x).alias(f"d{i}") for i, x in enumerate(d)]) for d in steps])
    part = [F.shiftright("cell", 5 * i).bitwiseAND(F.lit(31)) + F.col(f"s.d{i}") for i in range(PARTS)]
    inside = [p.between(0, 16) for p in part]
    ask = tiles.select("cell", "tile", "prints", F.explode(away).alias("s"))
    for ok in inside:
        ask = ask.where(ok)
    to = sum((p * F.lit(32**i) for i, p in enumerate(part)), F.lit(0)).cast("int")
    ask = ask.select(F.col("cell").alias("from"), F.col("tile").alias("t"), F.col("prints").alias("a"), to.alias("cell"))
    pairs = ask.join(tiles.withColumnRenamed("prints", "b"), "cell").where("from <> cell or t <= tile").select("a", "b")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [spanning_forest(np.asarray(a, np.int64), np.asarray(b, np.int64), radius) for a, b in zip(batch["a"], batch["b"])]
            yield pd.DataFrame({"a": np.concatenate([x for x, _ in links] or [[]]), "b": np.concatenate([y for _, y in links] or [[]])}, dtype=np.int64)

    return pairs.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, radius: int = 3) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id`` that links
    of at most ``radius`` differing bits reach, itself included.  Rows without an id get a null component unless
    a document with an id is linked to them."""
    found = work_table(fingerprints(docs, shingle), "fingerprints")
    distinct = work_table(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(near_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    known = work_table(rooted.join(first, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return found.join(small_side(known), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest ``doc_id``.

    Rows without an id are kept.
    """
    copies = near_duplicates(docs, shingle, radius).where("doc_id <> component_id").select(F.col("doc_id").alias("id"))
    copies = small_side(work_table(copies.distinct(), "near-copies"))
    return docs.alias("d").join(copies.alias("c"), F.col("d.doc_id") == F.col("c.id"), "left_anti").select("d.*")
