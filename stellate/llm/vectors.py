"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations.

A vector is rotated by three rounds of random signs and a Hadamard transform and
hashed to its closest signed axis. Several such hashes form a bucket of one table.
Each vector also probes the bucket in which its least certain hash takes its second
choice. The number of hashes in a table follows the number of vectors, so that
unrelated vectors rarely meet at any size. The number of tables follows the number of
hashes, so that a pair exactly at the threshold meets with the probability ``FOUND``
at any size. Pairs that meet in a small bucket are verified by their cosine, so chains
of unrelated vectors connect nothing. Vectors connected by verified pairs or by larger
buckets form clusters; inside a cluster every pair is compared, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.links import bucket_edges, connected_components, dealt_groups
from stellate.llm.tables import stored, table
from stellate.llm.text import mix

#: Probability that a pair exactly at the threshold shares a bucket.
FOUND = 0.995
#: Vectors in one block of a cluster.
BLOCK = 2048
#: Buckets of at most this many vectors give all their pairs.
PAIRED = 16
#: Rows whose cosines are held at a time.
CHUNK = 512


def signs_of(width: int) -> np.ndarray:
    """Hadamard matrix; the width is a power of two."""
    matrix = np.ones((1, 1), np.float32)
    while len(matrix) < width:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix


_SIGNS = signs_of(64)


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, up to six levels at a time; the width is a power of two."""
    shape, step = x.shape, 1
    while step < shape[1]:
        size = min(len(_SIGNS), shape[1] // step)
        signs = _SIGNS[:size, :size]
        x = x.reshape(-1, size) @ signs if step == 1 else signs @ x.reshape(-1, size, step)
        step *= size
    return x.reshape(shape)


def cross_polytope(x: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Closest signed axis of each rotated row, the second closest, and the gap between them."""
    signs = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (3, x.shape[1]))
    for flip in signs:
        x = hadamard(x * flip) / np.float32(np.sqrt(x.shape[1]))
    size, rows = np.abs(x), np.arange(len(x))
    best = size.argmax(axis=1)
    top = size[rows, best].copy()
    size[rows, best] = -1
    second = size.argmax(axis=1)
    code = lambda axis: (2 * axis + (x[rows, axis] < 0)).astype(np.uint64)
    return code(best), code(second), top - size[rows, second]


def bucket_keys(x: np.ndarray, hashes: int, tables: int) -> np.ndarray:
    """Two buckets a table for each row: its own and its best probe."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x.astype(np.float32), ((0, 0), (0, width - x.shape[1])))
    keys = np.zeros((len(x), 2 * tables), np.uint64)
    for t in range(tables):
        found = [cross_polytope(x, t * hashes + k) for k in range(hashes)]
        weakest = np.argmin([gap for _, _, gap in found], axis=0)
        for probe in range(2):
            key = np.full(len(x), t, np.uint64)
            for k, (first, second, _) in enumerate(found):
                key = mix(key * np.uint64(2 * width + 1) + np.where((weakest == k) & (probe == 1), second, first))
            keys[:, 2 * t + probe] = key
    return keys


def pairs_at(cosine: float, length: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Random pairs of unit vectors with this cosine."""
    one, other = np.random.default_rng(seed).normal(size=(2, count, max(2, length)))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    return one, cosine * one + np.sqrt(max(0.0, 1 - cosine**2)) * other


def meeting(one: np.ndarray, other: np.ndarray, hashes: int, tables: int) -> np.ndarray:
    """Whether the vectors of each pair (rows) share a bucket in each table (columns)."""
    one, other = (bucket_keys(x, hashes, tables).reshape(len(x), tables, 2) for x in (one, other))
    return (one[:, :, :, None] == other[:, :, None, :]).any(axis=(2, 3))


def table_plan(count: int, length: int, least: float) -> tuple[int, int]:
    """Hashes in a table and number of tables for ``count`` vectors of a length.

    How often a pair at the threshold meets in one table is measured on random pairs.
    There are enough hashes for a vector to meet less than one unrelated vector in all
    tables together, as clusters would grow into each other otherwise.
    """
    axes = 2 * max(2, length)
    hashes = max(1, int(np.ceil(np.log(8 * max(1, count)) / np.log(axes))))
    one, other = pairs_at(least, length, 2048)
    while True:
        met = meeting(one, other, hashes, 8)
        rate = min(max(met.mean(), 1 / met.size), 1 - 1e-9)
        tables = int(np.ceil(np.log(1 - FOUND) / np.log1p(-rate)))
        if np.log(8 * tables * max(1, count)) <= hashes * np.log(axes):
            return hashes, tables
        hashes += 1


def verified(x: np.ndarray, count: np.ndarray, side: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Per row, its linked vectors (copies counted) and the smallest row connected to it.

    Rows of side 0 are compared with rows of side 1; side 2 is on both.
    """
    unit = x.astype(float)
    unit = unit / np.abs(unit).max(axis=1, keepdims=True)
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    links, label, pairs = np.zeros(len(x), np.int64), np.arange(len(x)), []
    for at in range(0, len(x), CHUNK):
        rows = np.arange(at, min(at + CHUNK, len(x)))
        near = unit[rows] @ unit.T >= least
        near &= (side[rows, None] == 2) | (side[rows, None] != side[None, :])
        near[rows - at, rows] = False
        links[rows] = near @ count
        pairs.append(np.stack(np.nonzero(near)).astype(np.int32) + np.array([[at], [0]], np.int32))
    one, other = np.concatenate(pairs, axis=1)
    while len(one):
        new = label.copy()
        np.minimum.at(new, one, label[other])
        new = new[new]
        if (new == label).all():
            break
        label = new
    return links, label


def close_pairs(buckets: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """Edges ``a``, ``b`` between vectors that share a bucket.

    ``buckets`` has columns ``bucket`` and ``id``, ``vectors`` has ``id`` and ``vector``.
    Buckets of up to ``PAIRED`` vectors give their pairs with a cosine of at least ``least``,
    each verified once however many buckets it shares. Larger ones link every member to
    their smallest, unverified.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(buckets.join(sizes, "bucket"), "shared-buckets")

    def to_close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["one"].map(len)):
                one, other = (np.stack(part[side].to_numpy()).astype(float) for side in ("one", "other"))
                one, other = (x / np.abs(x).max(axis=1, keepdims=True) for x in (one, other))
                cosine = (one * other).sum(axis=1) / np.linalg.norm(one, axis=1) / np.linalg.norm(other, axis=1)
                # Clusters are compared again; rounding must not lose a pair at the threshold here.
                yield part.loc[cosine >= least - 1e-9, ["a", "b"]]

    members = shared.where(F.col("size") <= PAIRED).groupBy("bucket").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    pairs = members.select("ids", F.posexplode("ids").alias("at", "a"))
    pairs = pairs.select("a", F.explode(F.slice("ids", F.col("at") + 2, PAIRED)).alias("b")).distinct()
    for id_, side in (("a", "one"), ("b", "other")):
        # There may be far more pairs than their source's size suggests, so neither side is broadcast.
        pairs = pairs.hint("merge").join(vectors.select(F.col("id").alias(id_), F.col("vector").alias(side)), id_)
    close = pairs.where(F.size("one") == F.size("other")).select("a", "b", "one", "other").mapInPandas(to_close, "a long, b long")
    return close.union(bucket_edges(shared.where(F.col("size") > PAIRED)))


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """Links between vectors with a cosine of at least ``least``.

    Returns ``key``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest key reachable) and ``kept`` (whether that is the vector itself). A
    vector that is null, empty, zero, or has null or non-finite parts links with
    nothing, and so do vectors of different lengths with each other. Equal vectors are compared once
    and counted. Every link returned is verified. In vectors of some dozens of dimensions
    or more, hashing misses a link at the threshold with a probability of about 0.5 %,
    whatever the number of vectors, and closer ones less often; it may miss more in much
    narrower vectors.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    sound = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    copies = rows.where("sound").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    copies = stored(copies, "vector-copies")
    longest = copies.agg(F.count("*"), F.max(F.size("vector"))).first()
    hashes, tables = table_plan(longest[0], longest[1] or 2, least)

    def to_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                keys = bucket_keys(np.stack(part["vector"].to_numpy()), hashes, tables) + np.uint64(size)
                yield pd.DataFrame({"bucket": keys.view(np.int64).reshape(-1), "id": np.repeat(part["id"].to_numpy(), keys.shape[1])})

    def to_links(part: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"id": part["id"].iloc[:0], "links": part["copies"].iloc[:0], "root": part["id"].iloc[:0]})]
        part = part.assign(size=part["vector"].map(len))
        for (_, left, right, _), rows in part.groupby(["component", "left", "right", "size"], sort=False):
            rows = rows.sort_values("id")
            side = np.full(len(rows), 2) if left == right else (rows["block"] == right).to_numpy().astype(int)
            links, label = verified(np.stack(rows["vector"].to_numpy()), rows["copies"].to_numpy(), side, least)
            ids = rows["id"].to_numpy()
            found.append(pd.DataFrame({"id": ids, "links": links, "root": ids[label]}))
        return pd.concat(found)

    buckets = stored(copies.select("id", "vector").mapInPandas(to_buckets, "bucket long, id long"), "vector-buckets")
    members = connected_components(close_pairs(buckets, copies, least)).withColumn("weight", F.lit(1))
    dealt = dealt_groups(stored(members, "vector-clusters"), BLOCK).join(copies, "id")
    links = stored(dealt.groupBy("task").applyInPandas(to_links, "id long, links long, root long"), "vector-links")
    linked = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("id").agg(F.sum("links").alias("links")).join(linked, "id", "left")
    counted = copies.join(counted, "id", "left").select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    found = rows.where("sound").join(counted, "vector").select("id", "n_links", "component_id")
    found = found.union(rows.where("not sound").select("id", F.lit(0).cast("long"), "id"))
    return found.select(F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of all embeddings at a cosine of 0.9."""
    return near_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"))
