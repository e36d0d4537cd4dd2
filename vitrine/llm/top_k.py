"""The highest inner products of every query vector with all other vectors, exactly.

Queries are dealt into blocks and all vectors into shards. A block and a shard
meet in one task, which multiplies them tile by tile and keeps the best of each
tile, so its memory depends on the tile and not on the tables. The top lists of
a query, one for each shard, are then merged as a tree: a few lists at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.vectors import matrix

# Vectors in a block of queries and in a shard, and on the two sides of a tile.
BLOCK_ROWS = 65_536
SHARD_ROWS = 65_536
TILE_QUERIES = 512
TILE_ROWS = 8_192
# Lists merged into one at a time.
MERGED_LISTS = 16
# Up to here, sums of whole numbers are exact in floating point.
EXACT = 2**53


def best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of every row, ties to the smaller id, in order of row and rank."""
    order = np.lexsort((ids, -scores, rows))
    rows, scores, ids = rows[order], scores[order], ids[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[rank < k], scores[rank < k], ids[rank < k]


def tile_best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """The best k of one tile for each of its queries, as (row, score, id); vectors with the query's id don't count."""
    scores = queries @ vectors.T
    other = query_ids[:, None] != ids
    if k < len(ids):
        # A query's own vectors are set below all others while the k-th best score is looked for.
        ranked = np.where(other, scores, np.iinfo("int64").min if scores.dtype.kind == "i" else -np.inf)
        least = np.partition(ranked, len(ids) - k, axis=1)[:, len(ids) - k]
        other &= scores >= least[:, None]
    rows, columns = np.nonzero(other)
    return best(rows, scores[rows, columns].astype("int64"), ids[columns], k)


def _search(k: int, key: str, vector: str):
    """The top lists of a block of queries within a shard."""

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and shard.num_rows:
            sides = (queries["query_id"].to_numpy(), matrix(queries["query"])), (shard[key].to_numpy(), matrix(shard[vector]))
            largest = [int(np.abs(m).max()) for _, m in sides]
            kind = "float64" if largest[0] * largest[1] * sides[0][1].shape[1] < EXACT else "int64"
            (query_ids, left), (ids, right) = [(i, m.astype(kind)) for i, m in sides]
            for at in range(0, len(query_ids), TILE_QUERIES):
                block = slice(at, at + TILE_QUERIES)
                top = (np.empty(0, "int64"),) * 3
                for start in range(0, len(ids), TILE_ROWS):
                    tile = slice(start, start + TILE_ROWS)
                    more = tile_best(left[block], query_ids[block], right[tile], ids[tile], k)
                    top = best(*(np.concatenate(pair) for pair in zip(top, more)), k)
                found.append((query_ids[block][top[0]], top[1], top[2]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, "int64")] * 3
        starts = np.flatnonzero(np.diff(columns[0], prepend=columns[0][:1] - 1))
        offsets = pa.array(np.append(starts, len(columns[0])), pa.int32())
        # Lists sort by themselves: the highest score first, then the smallest id.
        pairs = pa.StructArray.from_arrays([pa.array(-columns[1]), pa.array(columns[2])], ["below", "id"])
        shards = pa.array(np.full(len(starts), shard["shard"][0].as_py() if shard.num_rows else 0, "int64"))
        return pa.table([pa.array(columns[0][starts]), shards, pa.ListArray.from_arrays(offsets, pairs)], ["query_id", "shard", "top"])

    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int, key: str, vector: str) -> DataFrame:
    """(query_id, rank, ``key``, score): the k highest inner products of each query with ``vectors``, ties to the smaller key.

    Both tables hold ``key`` as bigint and ``vector`` as array<bigint> of one
    length, as ``whole_vectors`` makes them. A query isn't compared with vectors
    of its own key, and has fewer than k rows if there are fewer others. Queries
    of one key count once, with the smallest of their vectors; repeated rows of
    ``vectors`` each take a rank.
    """
    asked = queries.groupBy(F.col(key).alias("query_id")).agg(F.min(vector).alias("query"))
    n_vectors, n_queries = vectors.count(), asked.count()
    # Small tables are still dealt to all cores.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-n_vectors // SHARD_ROWS), min(cores, -(-n_vectors // TILE_ROWS)), 1)
    blocks = max(-(-n_queries // BLOCK_ROWS), 1)

    def dealt(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(n))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = asked.select("query_id", "query", dealt("query_id", blocks).alias("block"), each(shards).alias("shard"))
    right = vectors.select(key, vector, each(blocks).alias("block"), dealt(key, shards).alias("shard"))
    lists = (
        left.groupBy("block", "shard")
        .cogroup(right.groupBy("block", "shard"))
        .applyInArrow(_search(k, key, vector), "query_id bigint, shard bigint, top array<struct<below:bigint,id:bigint>>")
    )
    while True:
        lists = lists.groupBy("query_id", F.floor(F.col("shard") / MERGED_LISTS).alias("shard")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top")
        )
        shards = -(-shards // MERGED_LISTS)
        if shards == 1:
            break
    ranked = lists.select("query_id", F.posexplode("top").alias("at", "found"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("found.id").alias(key), (-F.col("found.below")).alias("score"))
