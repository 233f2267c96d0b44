"""Sharding by vector bin packing: bytes, tokens and rows balanced jointly.

Documents with equal texts form a group that stays together. Ordinary groups are
gathered into ``BUNDLES`` bundles by hash; a group that is large for a bundle is
packed by itself, and one that would fill over half a shard is cut into pieces by a
hash of the key. Bundles are then placed, largest first, where the dot product of
their size vector with the shard's residual capacity is highest, and small bundles
move until bytes are level. Only sizes of bundles reach the driver; their number
is bounded whatever the number of documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.llm.mixture import word_count
from stellate.llm.tables import stored, table

BUNDLES = 4096
#: A group with a larger share of bytes, tokens or rows is packed by itself. At most 3 / HEAVY groups are.
HEAVY = 1 / (2 * BUNDLES)
#: Pieces of a large group, in which its rows are numbered, hold about this share of one shard.
PIECE = 1 / 8
#: A group with a larger share of one shard is spread over several.
WHOLE = 1 / 2
SIZES = ("size", "tokens", "rows")


def place(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each size vector, by largest dot product with the residual capacity."""
    total = vectors.sum(axis=0, dtype=float)
    scaled = vectors * (shards / np.where(total > 0, total, 1))
    residual = np.ones((shards, vectors.shape[1]))
    chosen = np.zeros(len(vectors), np.int64)
    for i in np.argsort(-scaled.max(axis=1), kind="stable"):
        fits = (residual >= scaled[i]).all(axis=1)
        score = residual @ scaled[i]
        chosen[i] = np.argmax(np.where(fits, score, -np.inf)) if fits.any() else np.argmax(residual[:, 0])
        residual[chosen[i]] -= scaled[i]
    return level(vectors[:, 0], chosen, shards)


def level(size: np.ndarray, chosen: np.ndarray, shards: int) -> np.ndarray:
    """Move or swap bundles between the fullest and the emptiest shard while that brings their bytes nearer."""
    load = np.bincount(chosen, size, shards)
    for _ in range(64 * shards):
        top, low = int(load.argmax()), int(load.argmin())
        gap = load[top] - load[low]
        mine, other = np.flatnonzero(chosen == top), np.flatnonzero(chosen == low)
        if gap <= 1 or not len(mine):
            break
        other = other[np.argsort(size[other], kind="stable")]
        theirs = np.r_[0, size[other]]
        at = np.clip(np.searchsorted(theirs, size[mine] - gap / 2), 0, len(theirs) - 1)
        moved = size[mine] - theirs[at]
        best = int(np.argmin(np.abs(moved - gap / 2)))
        if not 0 < moved[best] < gap:
            break
        chosen[mine[best]] = low
        if at[best]:
            chosen[other[at[best] - 1]] = top
        load[top] -= moved[best]
        load[low] += moved[best]
    return chosen


def pack_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 16) -> DataFrame:
    """Shard and slot of each document.

    Returns ``key``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard`` and
    ``slot``, which counts from 0 without gaps within each shard. A null text has
    size 1 and the checksum of an empty one; null and empty texts form one group.
    An empty input gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    items = stored(
        documents.select(
            F.col(key),
            (F.octet_length(body) + 1).cast("long").alias("size"),
            word_count(text).alias("tokens"),
            F.lit(1).cast("long").alias("rows"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.xxhash64(body).alias("group"),
        ),
        "packing-items",
    )
    total = items.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SIZES]).first()
    share = F.greatest(*[F.sum(c) / F.lit(float(max(total[c], 1))) for c in SIZES])
    heavy = items.groupBy("group").agg(share.alias("share")).where(F.col("share") > HEAVY)
    pieces = F.ceil(F.col("share") * F.lit(shards / PIECE)).cast("int")
    heavy = heavy.select("group", pieces.alias("pieces"), (F.col("share") > WHOLE / shards).alias("spread"))
    piece = F.pmod(F.xxhash64(F.col(key)), F.col("pieces"))
    bundled = items.join(F.broadcast(heavy), "group", "left").withColumn(
        "bundle",
        F.when(F.col("pieces").isNull(), F.pmod(F.col("group"), F.lit(BUNDLES))).otherwise(
            F.xxhash64("group", piece).bitwiseOR(F.lit(BUNDLES))
        ),
    )
    unit = F.when(F.col("spread") | F.col("pieces").isNull(), F.col("bundle")).otherwise(F.col("group"))
    bundled = stored(bundled.withColumn("unit", unit).drop("pieces", "spread", "group"), "packing-bundles")
    sizes = bundled.groupBy("unit", "bundle").agg(*[F.sum(c).alias(c) for c in SIZES]).toPandas()
    sizes = sizes.sort_values(["unit", "bundle"], ignore_index=True)
    units = sizes.groupby("unit")[list(SIZES)].sum()
    shard = pd.Series(place(units.to_numpy(np.int64), shards), units.index, dtype="int64")
    sizes["shard"] = sizes["unit"].map(shard)
    sizes["first"] = sizes.groupby("shard")["rows"].cumsum() - sizes["rows"]
    placed = documents.sparkSession.createDataFrame(
        [tuple(map(int, r)) for r in sizes[["bundle", "shard", "first"]].itertuples(index=False)],
        "bundle long, shard int, first long",
    )
    inside = F.row_number().over(Window.partitionBy("bundle").orderBy(key)) - 1
    return bundled.withColumn("inside", inside).join(F.broadcast(placed), "bundle").select(
        key, "size", "text_crc32", "shard", (F.col("first") + F.col("inside")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 16 shards with nearly equal bytes."""
    packed = pack_documents(table(spark, folder, "documents").select("doc_id", "text"))
    return packed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
