"""Labelled texts for the classifiers: bounded samples, and the cut between two classes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, ``text`` and ``label`` (0 or 1) of at most ``limit`` labelled documents.

    The labels are sampled first, by a hash of the key, so that texts are neither
    shuffled nor kept for labels that aren't used. Rows without a label or key are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64(F.col(key).cast("string")), key)
        .limit(limit)
    )
    found = documents.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(chosen), key)
    return found.select(F.col(key).cast("string").alias("key"), "text", "label")


def best_cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score that separates 0 from 1 with the smallest sum of both classes' error rates.

    Among equally good cuts the middle one is taken; it never falls between equal scores.
    """
    order = np.argsort(scores, kind="stable")
    scores, labels = scores[order], labels[order]
    missed = np.r_[0, np.cumsum(labels)] / max(1, labels.sum())
    raised = 1 - np.r_[0, np.cumsum(1 - labels)] / max(1, (1 - labels).sum())
    between = np.r_[True, scores[1:] > scores[:-1], True]
    loss = np.where(between, missed + raised, np.inf)
    best = np.flatnonzero(loss <= loss.min() + 1e-9)
    middle = best[len(best) // 2]
    edges = np.r_[scores[0] - 1, scores, scores[-1] + 1]
    return float((edges[middle] + edges[middle + 1]) / 2)
