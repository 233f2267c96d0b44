"""Hard negatives for training embeddings, by threshold joins with an inverted index.

For each anchor the closest vectors of its own label are its positives. A hard negative
of a positive has another label and a score in a window just below the positive's: close
enough to teach something, and not so close that its label is in doubt.

Scores are inner products. A search starts with a high threshold and lowers it until
every window is full or its lower end is reached. For each threshold an inverted index
lists, by dimension, the vectors with a part there. It omits the last dimensions of a
vector where the norm of that rest is too small to reach the threshold alone. Partial
scores are summed over the lists, vectors are pruned that can't reach the threshold even
with all of the remaining norms, and those left are scored exactly.

Vectors are dealt into blocks and anchors into groups. Each task searches one block for
one group, and the best of all blocks are merged for each window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.llm.tables import stored

#: Vectors that one task indexes, and anchors that it serves, on average.
BLOCK, GROUP = 1 << 15, 1 << 17
#: Thresholds of the searches, as shares of the anchor's norm times the longest vector's.
SHARES = (0.8, 0.6, 0.4, 0.2, 0.0)
#: Dimensions that are summed at a time, anchors that are searched at a time, and pairs that are scored at a time.
STEP, TOGETHER, PAIRS = 8, 16, 1 << 16
LEAST, MOST = -(1 << 62), 1 << 62


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        rows[i, : len(vector)] = vector
    return rows


def rest_norms(rows: np.ndarray) -> np.ndarray:
    """Norm of what follows from each dimension on; one more column than ``rows``, of zeros."""
    squares = np.cumsum(np.square(rows[:, ::-1].astype(float)), axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1))))


class Index:
    """Lists of a block's vectors by dimension, for scores of at least ``ratio`` times an anchor's norm."""

    def __init__(self, rows: np.ndarray, rests: np.ndarray, ratio: float):
        listed = (rests[:, :-1] >= ratio * (1 - 1e-9)).sum(axis=1)
        self.order = np.argsort(-listed, kind="stable")[: int((listed > 0).sum())]
        self.ends = np.minimum(-(-listed[self.order] // STEP) * STEP, rows.shape[1])
        self.rests = rests[self.order, self.ends]
        self.lists = []
        for first in range(0, rows.shape[1], STEP):
            held = int((self.ends > first).sum())
            self.lists.append(rows[self.order[:held], first : first + STEP].T.astype(float))

    def candidates(self, anchors: np.ndarray, rests: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the (anchor, vector) pairs that may score ``least``, one for each anchor, or more."""
        scores = np.zeros((len(anchors), len(self.order)))
        for i, held in enumerate(self.lists):
            scores[:, : held.shape[1]] += anchors[:, i * STEP : (i + 1) * STEP] @ held
        scores += rests[:, self.ends] * self.rests
        slack = 0.5 + 1e-9 * np.abs(scores).max(initial=0)
        anchor, at = np.nonzero(scores >= least[:, None] - slack)
        return anchor, self.order[at]


def best_in_windows(block: pd.DataFrame, anchors: pd.DataFrame, k: int, same: bool) -> pd.DataFrame:
    """The k best vectors of a block in each window of each anchor.

    ``block`` has columns ``id``, ``label`` and ``vector``; ``anchors`` also ``lows`` and
    ``highs``, the bounds of its windows. Vectors have the anchor's label if ``same``,
    else another one. Returns ``anchor``, ``window`` (its number), ``id`` and ``score``.
    """
    found = [(np.zeros(0, np.int64),) * 4]
    if len(block) and len(anchors):
        width = max(1, block["vector"].map(len).max(), anchors["vector"].map(len).max())
        rows, asked = matrix(block["vector"], width), matrix(anchors["vector"], width)
        # Dimensions that hold most come first, so that little is left for the rest.
        heavy = np.argsort(-np.square(rows.astype(float)).sum(axis=0), kind="stable")
        rows, asked = rows[:, heavy], asked[:, heavy]
        rests, asked_rests = rest_norms(rows), rest_norms(asked)
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        keys, own = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        lows, highs = list(anchors["lows"]), list(anchors["highs"])
        floor = np.array([min(low, default=MOST) for low in lows], float)
        waiting = np.arange(len(anchors))
        for share in (*SHARES, None):
            ratio = (share or 0) * rests[:, 0].max()
            # A vector left out of the lists scores less than this; scores are whole, so an anchor of zeros has nothing from 1 on.
            reach = np.where(asked_rests[:, 0] > 0, ratio * asked_rests[:, 0], float(ratio > 0))
            least = floor if share is None else np.maximum(floor, reach)
            index, unfilled = Index(rows, rests, ratio), []
            for some in np.split(waiting, range(TOGETHER, len(waiting), TOGETHER)):
                anchor, at = index.candidates(asked[some].astype(float), asked_rests[some], least[some])
                kept = ((labels[at] == own[some[anchor]]) == same) & (ids[at] != keys[some[anchor]])
                anchor, at = anchor[kept], at[kept]
                pairs = range(0, len(at), PAIRS)
                score = np.concatenate(
                    [np.zeros(0, np.int64), *[np.einsum("ij,ij->i", asked[some[anchor[i : i + PAIRS]]], rows[at[i : i + PAIRS]]) for i in pairs]]
                )
                ends = np.searchsorted(anchor, np.arange(len(some) + 1))
                for i, number in enumerate(some):
                    near, scores = at[ends[i] : ends[i + 1]], score[ends[i] : ends[i + 1]]
                    full, best = True, []
                    for window, (low, high) in enumerate(zip(lows[number], highs[number], strict=True)):
                        inside = np.flatnonzero((scores >= max(low, least[number])) & (scores <= high))
                        first = inside[np.lexsort((ids[near[inside]], -scores[inside]))[:k]]
                        full &= len(first) == k or least[number] <= low
                        best.append((np.full(len(first), keys[number]), np.full(len(first), window), ids[near[first]], scores[first]))
                    if full:
                        found += best
                    else:
                        unfilled.append(number)
            waiting = np.array(unfilled, np.int64)
            if not len(waiting):
                break
    return pd.DataFrame(dict(zip(("anchor", "window", "id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def join_windows(vectors: DataFrame, anchors: DataFrame, k: int, same: bool, block: int, group: int) -> DataFrame:
    """The k best vectors of all blocks in each window of each anchor, with their ``rank`` there; ties by id."""
    blocks, groups = 1 + vectors.count() // block, 1 + anchors.count() // group
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = vectors.withColumn("block", part(blocks)).withColumn("group", every(groups))
    asked = anchors.withColumn("group", part(groups)).withColumn("block", every(blocks))
    found = held.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInPandas(
        lambda rows, queries: best_in_windows(rows, queries, k, same), "anchor long, window int, id long, score long"
    )
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256,
    key: str = "vec_id", vector: str = "embedding", label: str = "label", block: int = BLOCK, group: int = GROUP,
) -> DataFrame:
    """Hard negatives for the rows where ``anchors`` is true.

    Components become ``floor(scale * x)``, so that scores are whole numbers and equal
    everywhere; they must fit in 64 bits. An anchor's positives are the ``positives``
    best other rows of its label. Each gets the ``negatives`` best rows of other labels
    that score from ``low`` to ``high`` percent of it, or all if there are fewer. Ties go
    to the smaller key. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without a key or label, and vectors that are null or hold null or non-finite
    parts take no part. Shorter vectors count as if they ended in zeros. Rows that repeat
    a key are rows of their own, but an anchor is asked once and never meets its own key.
    """
    sound = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    whole = F.transform(vector, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    taking = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & sound)
    rows = stored(
        taking.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"), anchors.alias("asked")),
        "scored-vectors",
    )
    asked = rows.where("asked").groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    asked, rows = stored(asked, "anchors"), rows.drop("asked")
    one = lambda bound: F.array(F.lit(bound).cast("long"))
    near = join_windows(rows, asked.withColumn("lows", one(LEAST)).withColumn("highs", one(MOST)), positives, True, block, group)
    near = stored(near.select("anchor", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    ranked = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_score"))).alias("p"))
    bound = lambda percent, way: F.transform("p", lambda p: way(p["positive_score"] * percent / F.lit(100).cast("decimal(3,0)")).cast("long"))
    windows = ranked.select("id", bound(low, F.ceil).alias("lows"), bound(high, F.floor).alias("highs"))
    found = join_windows(rows, stored(asked.join(windows, "id"), "windows"), negatives, False, block, group)
    found = found.select("anchor", (F.col("window") + 1).alias("at"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"), F.col("rank").alias("place"))
    return found.join(near.withColumnRenamed("rank", "at"), ["anchor", "at"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
