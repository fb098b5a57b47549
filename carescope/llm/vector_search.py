"""Exact search for the vectors with the highest integer inner products, by a three-phase uniform threshold.

Vectors are packed into tiles, and each tile keeps two score lists for a query: the products over the first and
over the second half of the components.

1. Every tile gives the totals of its best entries of either list; the k-th best of all is a safe cutoff.
2. An entry can only reach the cutoff if one of its two partial scores reaches half of it.  With the cutoff sent
   back, each tile collects all such entries.
3. Their totals are resolved exactly, and at most k of them leave a tile.

Queries go against all vectors tile by tile, so no task holds more than two tiles and the products of a few queries.
Tiles meet by a shuffle: every query goes to every tile, which is far more than the driver could broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import work_table

#: Bytes of components in a tile of queries, and at most in a tile of the vectors that are searched.
QUERY_BYTES = 1 << 20
BASE_BYTES = 8 << 20
#: Tiles of searched vectors hold no more than queries' do until there are so many, so that small tables keep all cores busy.
SPREAD = 48
#: Products computed at a time.
PRODUCTS = 1 << 21
#: Products below this bound are exact in floating point.
EXACT = 2**53


def integer_components(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, v): floor(scale * x) of every component x, zeros appended up to the longest vector's length.

    Vectors that are null, or hold a null or non-finite component, are left out."""
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    x = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", x.alias("x")).where(F.col("x").isNotNull() & F.forall("x", lambda c: F.coalesce(real(c), F.lit(False))))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    whole = F.transform("x", lambda c: F.floor(c * scale).cast("long"))
    return rows.select("vec_id", F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))).alias("v"))


def tiled(vectors: DataFrame, prefix: str, most: int, spread: int = 1) -> DataFrame:
    """Rows (tile, ids, values) of about ``most`` bytes each, or less while there are fewer than ``spread``."""
    size = vectors.agg(F.sum(F.size("v").cast("long") * 8)).first()[0] or 0
    tiles = max(1, -(-size // most), min(spread, -(-size // QUERY_BYTES)))
    return (
        vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).alias("tile"))
        .agg(F.collect_list(F.struct("vec_id", "v")).alias("rows"))
        .select("tile", F.col("rows.vec_id").alias(f"{prefix}_ids"), F.flatten("rows.v").alias(f"{prefix}_values"))
    )


def _meet(queries: DataFrame, base: DataFrame) -> DataFrame:
    """Every tile of queries beside every tile of ``base``.

    The join is a merge join by name: Spark takes the size of ``queries`` from its files, before they are multiplied."""
    last = base.agg(F.max("tile")).first()[0] or 0
    places = F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))
    return queries.withColumn("tile", F.explode(places)).join(base.hint("merge"), "tile").drop("tile")


def _halves(query: np.ndarray, base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact products over the first and the second half of the components."""
    largest = max(1, np.abs(query).max(initial=0)) * float(max(1, np.abs(base).max(initial=0))) * max(1, query.shape[1])
    kind = np.float64 if largest < EXACT else np.int64
    query, base, half = query.astype(kind), base.astype(kind), query.shape[1] // 2
    return query[:, :half] @ base[:, :half].T, query[:, half:] @ base[:, half:].T


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the ``k`` other rows with the highest products.

    ``vectors`` has ``vec_id`` and ``embedding``.  Ties go to the smaller ``vec_id``; a query with fewer than
    ``k`` other rows gets them all.  Rows without an id are left out.
    """
    whole = work_table(integer_components(vectors.where("vec_id is not null"), scale), "integer-vectors")
    base = work_table(tiled(whole, "b", BASE_BYTES, SPREAD), "vector-tiles")
    queries = work_table(tiled(whole.where(is_query), "q", QUERY_BYTES), "query-tiles")

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            names = batch.schema.names
            for i in range(len(batch)):
                cell = lambda name: batch.column(names.index(name)).slice(i, 1).flatten().to_numpy(zero_copy_only=False)
                q_ids, b_ids = cell("q_ids"), cell("b_ids")
                order = np.argsort(b_ids, kind="stable")
                query, b = cell("q_values").reshape(len(q_ids), -1), cell("b_values").reshape(len(b_ids), -1)[order]
                cutoffs = cell("cutoffs") if "cutoffs" in names else None
                step = max(1, PRODUCTS // len(b_ids))
                for at in range(0, len(q_ids), step):
                    part = slice(at, at + step)
                    yield q_ids[part], b_ids[order], *_halves(query[part], b), None if cutoffs is None else cutoffs[part]

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 3
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["query_id", "vec_id", "score"])

    def best(q: int, ids: np.ndarray, scores: np.ndarray) -> tuple:
        keep = np.flatnonzero(ids != q)
        keep = keep[np.argsort(-scores[keep], kind="stable")[:k]]  # ids ascend, so ties go to the smaller
        return np.full(len(keep), q), ids[keep], scores[keep]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q_ids, ids, first, second, _ in products(batches):
            n, found = min(k + 1, len(ids)), []
            tops = [np.argpartition(part, len(ids) - n, axis=1)[:, -n:] for part in (first, second)]
            for i, q in enumerate(q_ids):
                listed = np.unique(np.concatenate([t[i] for t in tops]))
                found.append(best(q, ids[listed], (first[i] + second[i])[listed]))
            yield batch_of(found)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q_ids, ids, first, second, cutoffs in products(batches):
            found = []
            for i, (q, cutoff) in enumerate(zip(q_ids, cutoffs)):
                listed = np.flatnonzero((first[i] * 2 >= cutoff) | (second[i] * 2 >= cutoff))
                total = first[i][listed] + second[i][listed]
                reach = total >= cutoff
                found.append(best(q, ids[listed[reach]], total[reach]))
            yield batch_of(found)

    schema = "query_id long, vec_id long, score long"
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    local = _meet(queries, base).select("q_ids", "q_values", "b_ids", "b_values").mapInArrow(gather, schema)
    kth = local.withColumn("rank", rank).where(F.col("rank") <= k).groupBy("query_id")
    kth = kth.agg(F.when(F.count("*") >= k, F.min("score")).alias("cutoff"))
    lowest = F.lit(-(2**62)).cast("long")
    by_tile = (
        queries.select(F.col("tile").alias("q_tile"), F.posexplode("q_ids").alias("at", "query_id"))
        .join(kth, "query_id", "left")
        .groupBy("q_tile")
        .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("cutoff", lowest).alias("cutoff")))).alias("c"))
    )
    by_tile = work_table(by_tile.select("q_tile", F.col("c.cutoff").alias("cutoffs")), "cutoffs")
    bounded = queries.join(by_tile.hint("merge"), F.col("tile") == F.col("q_tile")).drop("q_tile")
    final = _meet(bounded, base).select("q_ids", "q_values", "cutoffs", "b_ids", "b_values").mapInArrow(resolve, schema)
    return final.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
