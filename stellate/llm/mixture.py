"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source is cut into blocks of documents by a keyed hash. Its target of words
becomes a quota of blocks: whole passes over the source, then blocks in permuted
order as far as they fit. A tree splits the quotas of all sources among the output
shards: every node deals its blocks to its two halves by a multivariate
hypergeometric draw, so each shard gets an exact number of blocks and the mix that
a random deal would give. Shards then take disjoint stretches of each source's
permuted blocks, and each shard is shuffled by itself.

Only sizes by source and block reach the driver or a single task: at most
``BLOCKS`` rows a source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.tables import stored, table

BLOCKS = 1024
#: Words of a shard's slice; slices of all shards are dealt to the output's tasks.
SLICE = 1 << 24
WEIGHTS = (3.0, 1.0, 2.0)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> F.Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[float], weights: Sequence[float], share: float, most: float) -> np.ndarray:
    """Share ``share`` times all sizes by weight; what exceeds ``most`` times a size goes to the others."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    target, open_ = np.zeros(len(size)), size > 0
    left = share * size.sum()
    while open_.any():
        part = left * weight / weight[open_].sum()
        full = open_ & (part >= most * size)
        if not full.any():
            target[open_] = part[open_]
            break
        target[full] = most * size[full]
        left -= target[full].sum()
        open_ &= ~full
    return target


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) in each shard (rows); shard totals differ by one at most."""
    if shards == 1:
        return quotas[None, :]
    half, total = shards // 2, int(quotas.sum())
    left = total * half // shards
    drawn = rng.multivariate_hypergeometric(quotas, left, method="marginals")
    return np.vstack([split_quotas(drawn, half, rng), split_quotas(quotas - drawn, shards - half, rng)])


def block_draws(size: np.ndarray, target: float, order: np.ndarray) -> np.ndarray:
    """How often each block is taken: whole passes, then blocks in ``order`` that bring the total nearer to the target."""
    total = int(size.sum())
    if not total:
        return np.zeros(len(size), np.int64)
    times = np.full(len(size), int(target // total))
    left = target - times[0] * total
    for i in order:
        if 0 < size[i] <= left:
            times[i] += 1
            left -= size[i]
    spare = np.flatnonzero((times == times.min()) & (size > 0) & (size < 2 * left))
    if len(spare):
        times[spare[np.argmin(np.abs(size[spare] - left))]] += 1
    return times


def mixture_plan(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Which blocks of which source go to which output shard.

    ``sized`` has ``source``, ``block`` and ``size``. Sources are ordered by code
    point, null last, and take the weights in turn. Returns a row for each source,
    block and ``copy`` (from 0) with its ``mix_shard``, besides ``source_size`` and ``target``;
    blocks that the mix leaves out have one row without a shard. An empty input
    gives no rows; a source without words has the target 0.
    """
    spark = sized.sparkSession
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("size")).toPandas()
    blocks["source"] = blocks["source"].astype(object).where(blocks["source"].notna(), None)
    names = sorted((s for s in blocks["source"].unique() if s is not None)) + [None] * bool(blocks["source"].isna().any())
    rank = {name: i for i, name in enumerate(names)}
    blocks["rank"] = [rank[s] for s in blocks["source"]]
    blocks = blocks.sort_values(["rank", "block"], ignore_index=True)
    totals = blocks.groupby("rank")["size"].sum().to_numpy(np.int64)
    wanted = targets(totals, [weights[i % len(weights)] for i in range(len(names))], share, most)
    rng, drawn = np.random.default_rng(seed), []
    for i, rows in blocks.groupby("rank"):
        size = rows["size"].to_numpy(np.int64)
        order = rng.permutation(len(size))
        times = block_draws(size, wanted[i], order)
        passes = [order[times[order] > k] for k in range(int(times.max(initial=0)))] or [order[:0]]
        nth = np.repeat(np.arange(len(passes)), [len(p) for p in passes])
        drawn.append((rows["block"].to_numpy(), np.concatenate(passes), times, nth))
    quotas = split_quotas(np.array([len(d[1]) for d in drawn], np.int64), shards, rng) if drawn else np.zeros((shards, 0), int)
    parts = []
    for i, (block, copies, times, nth) in enumerate(drawn):
        unused = block[times == 0]
        parts.append(pd.DataFrame({
            "source": pd.Series([names[i]] * (len(copies) + len(unused)), dtype=object),
            "block": np.r_[block[copies], unused],
            "mix_shard": pd.array([*np.repeat(np.arange(shards), quotas[:, i]), *[None] * len(unused)], "Int32"),
            "copy": np.r_[nth, np.zeros(len(unused), int)],
            "source_size": totals[i],
            "target": wanted[i],
        }))
    schema = "source string, block int, mix_shard int, copy int, source_size long, target double"
    if not parts:
        return spark.range(0).selectExpr("'' as source", "0 as block", "0 as mix_shard", "0 as copy", "id as source_size", "0D as target")
    rows = pd.concat(parts, ignore_index=True).astype({"mix_shard": object})
    return spark.createDataFrame([tuple(None if v is pd.NA else v for v in r) for r in rows.itertuples(index=False)], schema)


def sized_documents(documents: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Key, source, size in words and block of each document, written once."""
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(BLOCKS)).cast("int")
    return stored(documents.select(key, "source", word_count("text").alias("size"), block.alias("block")), "mixture-sizes")


def mix_sources(documents: DataFrame, key: str = "doc_id", seed: int = 0, copy: str | None = None, **options: object) -> DataFrame:
    """The mixed documents: their own columns, repeated as often as the mix takes them, dealt into shuffled shards.

    Each output partition holds whole shards, ordered by a keyed hash within each
    shard. Null texts have no words and follow their block. Columns of the input
    that are named like the plan's own keep their values. ``copy`` names a column
    that numbers the copies of a document from 0, in place of an earlier one.
    """
    documents = documents.drop(copy) if copy else documents
    sized = sized_documents(documents, key, seed)
    slices = max(64, (sized.agg(F.sum("size")).first()[0] or 0) // SLICE)
    # Written, the plan has a known size: Spark then sends it to the texts if it is small.
    plan = stored(mixture_plan(sized, seed=seed, **options), "mixture-plan")
    plan = plan.where("mix_shard is not null").select(
        F.col("source").alias("_of"), F.col("block").alias("_block"), F.col("mix_shard").alias("_shard"), F.col("copy").alias("_copy")
    )
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(BLOCKS)).cast("int")
    mixed = documents.join(plan, documents["source"].eqNullSafe(plan["_of"]) & (block == plan["_block"]))
    order = F.xxhash64(F.lit(seed + 1), F.col("_shard"), F.col(key))
    spread = mixed.repartition(F.col("_shard"), F.pmod(order, F.lit(slices)))
    return spread.sortWithinPartitions("_shard", order).select(*[documents[c] for c in documents.columns], *([F.col("_copy").alias(copy)] if copy else []))


def mixture_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    sized = sized_documents(table(spark, folder, "documents").select("doc_id", "source", "text"))
    plan = mixture_plan(sized).groupBy(F.col("source").alias("_of"), F.col("block").alias("_block")).agg(
        F.count("mix_shard").alias("times"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    )
    both = sized.join(plan, sized["source"].eqNullSafe(plan["_of"]) & (sized["block"] == plan["_block"]))
    return both.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
