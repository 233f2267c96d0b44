"""Exact top-k search over binary codes by incremental multi-index hashing.

A vector's code has one bit a dimension: whether the value exceeds the mean of that
dimension. Codes are cut into m segments of 16 bits, and every segment has an index.
Round r looks up all segment values that differ from the query's in r bits. Two codes
at a distance under m * (r + 1) differ in at most r bits in some segment, so after
round r every such code has been found. A query is finished once its k-th distance is
within that bound, and only then.

Codes are dealt into blocks and queries into groups. Each task indexes one block and
searches it for one group, and the best of all blocks are merged for each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.llm.tables import stored, table

SEGMENT = 16
#: Codes that one task indexes, and queries that it answers, on average.
BLOCK, GROUP = 1 << 18, 1 << 14


def binary_codes(vectors: DataFrame) -> DataFrame:
    """Columns ``id`` and ``code`` (16-bit segments) of sound vectors in ``id`` and ``vector``.

    Null and empty vectors, those with null or non-finite parts, and those whose
    length isn't the most common one have no code.
    """
    sound = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & (F.size("vector") > 0)
    vectors = vectors.where(sound)
    size = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    n = size["n"] if size else 1
    vectors = vectors.where(F.size("vector") == n)
    means = vectors.agg(*[F.avg(F.col("vector")[i].cast("double")) for i in range(n)]).first()
    middle = np.array([m or 0.0 for m in means])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.stack(batch["vector"].to_numpy()) > middle if len(batch) else np.zeros((0, n), bool)
            packed = np.packbits(np.pad(bits, ((0, 0), (0, -n % SEGMENT))), axis=1)
            yield pd.DataFrame({"id": batch["id"], "code": list(packed.view(">u2").astype(np.int32))})

    return vectors.select("id", "vector").mapInPandas(encode, "id long, code array<int>")


@cache
def flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    masks = np.arange(1 << SEGMENT)
    return masks[np.bitwise_count(masks) == radius]


class CodeIndex:
    """One index a segment over a block of codes: the rows that hold each segment value."""

    def __init__(self, codes: np.ndarray):
        """``codes`` has one row a code and one column a segment."""
        self.codes = codes.astype(np.uint16)
        self.rows = np.argsort(codes, axis=0, kind="stable").T
        counts = [np.bincount(column, minlength=1 << SEGMENT) for column in codes.T]
        self.ends = np.cumsum(counts, axis=1)
        self.starts = self.ends - counts

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the k nearest codes, and of all others as near as the k-th."""
        segments = self.codes.shape[1]
        k = min(k, len(self.codes))
        seen = np.zeros(len(self.codes), bool)
        rows, far = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT + 1):
            new = []
            for segment, own in enumerate(query):
                values = own ^ flips(radius)
                start, end = self.starts[segment, values], self.ends[segment, values]
                held = end > start
                start, count = start[held], (end - start)[held]
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                found = self.rows[segment, at]
                found = found[~seen[found]]
                seen[found] = True
                new.append(found)
            found = np.concatenate(new)
            rows = np.r_[rows, found]
            far = np.r_[far, np.bitwise_count(self.codes[found] ^ query.astype(np.uint16)).sum(axis=1, dtype=np.int64)]
            if (far < segments * (radius + 1)).sum() >= k:
                break
        near = far <= np.partition(far, k - 1)[k - 1]
        return rows[near], far[near]


def search_block(codes: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of ``codes`` (``id``, ``code``) for each of ``queries`` (``query``), ties by id."""
    found = [pd.DataFrame({"query": queries["query"].iloc[:0], "id": codes["id"].iloc[:0], "distance": np.zeros(0, np.int32)})]
    if len(codes) and len(queries):
        ids, index = codes["id"].to_numpy(), CodeIndex(np.stack(codes["code"].to_numpy()))
        for query in queries["query"]:
            rows, far = index.search(query, k)
            first = np.lexsort((ids[rows], far))[:k]
            found.append(pd.DataFrame({"query": [query] * len(first), "id": ids[rows[first]], "distance": far[first]}))
    return pd.concat(found)


def nearest(found: DataFrame, group: str, k: int) -> DataFrame:
    """The k nearest rows of each group, ties by id; Spark cuts each task's rows to k before the shuffle."""
    order = Window.partitionBy(group).orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding", block: int = BLOCK, group: int = GROUP
) -> DataFrame:
    """The k other vectors with the closest codes for each query.

    Returns ``key``, ``neighbour_id``, ``distance`` (bits) and ``rank``; ties go to the
    smaller id. Queries without a code return nothing, and with fewer than k other
    vectors all of them are returned. Equal query codes are searched once, and an index
    keeps the k + 1 smallest ids of equal codes, which is all that a result can hold.
    ``block`` codes and ``group`` queries, on average, meet in one task.
    """
    renamed = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    codes = stored(binary_codes(renamed(vectors)), "codes")
    asked = stored(codes.join(renamed(queries).select("id"), "id", "left_semi"), "asked-codes")
    index = stored(nearest(codes.withColumn("distance", F.lit(0)), "code", k + 1).select("id", "code"), "indexed-codes")
    wanted = stored(asked.select(F.col("code").alias("query")).distinct(), "query-codes")
    blocks, groups = 1 + index.count() // block, 1 + wanted.count() // group
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.select("id", "code", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(groups).alias("group"))
    wanted = wanted.select("query", F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int").alias("group"), every(blocks).alias("block"))
    found = index.groupBy("block", "group").cogroup(wanted.groupBy("block", "group")).applyInPandas(
        lambda held, searched: search_block(held, searched, k + 1), "query array<int>, id long, distance int"
    )
    best = nearest(found, "query", k + 1).select("query", "id", "distance")
    others = asked.select(F.col("id").alias(key), F.col("code").alias("query")).join(best, "query").where(F.col(key) != F.col("id"))
    return nearest(others, key, k).select(key, F.col("id").alias("neighbour_id"), "distance", "rank")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest codes for every fiftieth embedding, searched among all embeddings."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
