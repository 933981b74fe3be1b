"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree hashes a vector to a long string of bits, the sides of random hyperplanes that it
lies on, and keeps the strings sorted. Vectors that share a long prefix with the query are
likely near. A search finds the longest matches in every tree, then shortens the prefix in
all trees together, a bit at a time, until enough candidates are in range. All of them are
compared with the query on the original vectors.

Vectors are dealt by a hash of their id into shards of about equal, fixed size. Every shard
has a forest of its own, so memory is bounded and a crowded region is spread over all
shards. Queries come in blocks to each shard, and the shards' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.common import numbers


def usable(vector: str) -> Column:
    """Whether a vector is there, has finite components only, and is not zero."""
    v = F.col(vector).cast("array<double>")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(v.isNotNull() & ~odd & F.exists(v, lambda x: x != 0), F.lit(False))


class PrefixForest:
    """Sorted hash strings of ``vectors`` in ``trees`` trees, ``bits`` bits each (32 at most)."""

    def __init__(self, vectors: np.ndarray, trees: int, bits: int, seed: int = 7):
        self.vectors, self.bits = vectors, bits
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees, bits))
        strings = self.hash(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, 1)

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as numbers, a row per tree."""
        weights = 1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64)
        return np.array([(vectors @ self.planes[:, t] > 0) @ weights for t in range(self.planes.shape[1])])

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query, the rows found when ``enough`` are in range over all trees."""
        strings = self.hash(queries)
        low = np.zeros(strings.shape, np.int64)
        high = np.full(strings.shape, len(self.vectors))
        open_ = np.ones(len(queries), bool)
        for level in range(self.bits, 0, -1):
            step = 1 << self.bits - level
            first = strings[:, open_] // step * step
            a = np.array([np.searchsorted(s, f) for s, f in zip(self.strings, first)])
            b = np.array([np.searchsorted(s, f + step) for s, f in zip(self.strings, first)])
            done = (b - a).sum(0) >= enough
            at = np.flatnonzero(open_)[done]
            low[:, at], high[:, at] = a[:, done], b[:, done]
            open_[at] = False
            if not open_.any():
                break
        for i in range(len(queries)):
            found = np.zeros(len(self.vectors), bool)
            for order, a, b in zip(self.order, low[:, i], high[:, i]):
                found[order[a:b]] = True
            yield np.flatnonzero(found)


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def nearest(df: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 10,
            trees: int = 128, bits: int = 24, share: float = 1.0, shard_rows: int = 8_192, block_rows: int = 2_048) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller key. A
    query's own row (equal key) is no candidate. A search goes on until the ranges of all
    trees together hold ``share`` of the shard's rows, repeats included, which trades time
    for recall. Vectors that are null, zero, or hold null or non-finite components take no
    part, and neither do rows without a key; vectors of different lengths are never compared.
    Candidates that repeat a key are rows of their own. Of queries that repeat one, that with
    the smallest vector counts. No queries or no vectors give no rows.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        return rows.where(usable(vector) & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))

    rows = prepared(df).withColumn("dims", F.size("v"))
    asked = prepared(queries).groupBy("id").agg(F.min("v").alias("v")).withColumn("dims", F.size("v"))
    shards, blocks = rows.count() // shard_rows + 1, asked.count() // block_rows + 1
    shard, block = F.pmod(F.xxhash64("id"), F.lit(shards)), F.pmod(F.xxhash64("id"), F.lit(blocks))
    left = rows.withColumns({"shard": shard, "block": numbers(blocks)})
    right = asked.withColumns({"block": block, "shard": numbers(shards)})

    def search(data: pa.Table, wanted: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(data) and len(wanted):
            ids, vectors = data["id"].to_numpy(), _matrix(data["v"], len(data))
            asked_ids, points = wanted["id"].to_numpy(), _matrix(wanted["v"], len(wanted))
            forest = PrefixForest(vectors, trees, bits)
            enough = max(int(share * len(data)), 4 * k)
            for own, point, found in zip(asked_ids, points, forest.candidates(points, enough)):
                found = found[ids[found] != own]
                away = np.sqrt(((vectors[found] - point) ** 2).sum(1))
                for i in np.lexsort((ids[found], away))[:k]:
                    out["query_id"].append(own)
                    out["vec_id"].append(ids[found[i]])
                    out["score"].append(away[i])
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    keys = ["shard", "block", "dims"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
