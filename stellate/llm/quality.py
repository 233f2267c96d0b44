"""Quality scores of texts from pairwise preferences.

The model is that of Bradley and Terry: each text has a score, and the better of two
texts is preferred with a probability that grows with the difference of their scores.
A score is a sum over measures of a text's form (share of symbols, repeated words, word
lengths), each through a step function with a weight per step. The weights are learned
by logistic loss on pairs of one good and one poor labelled text. Only differences count
there, so the scores have no zero of their own: the texts are split at a quantile of the
labelled texts' scores, the one that separates good from poor best, and 0.5 is put there.

The model is fitted in one task on at most ``MAX_TRAIN`` labelled texts; every text is
scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stellate.llm.labelled import best_cut, labelled_texts
from stellate.llm.tables import table
from stellate.llm.text import Slice, distinct, slices, words

#: Labelled texts that the fit uses at most, chosen by a hash of the key.
MAX_TRAIN = 20_000
#: Preference pairs for each labelled text.
PAIRS = 8
#: Steps of each measure's function, with about as many training texts in each.
STEPS = 24
SEED = 12

#: Kinds of bytes: white space, symbols that no later kind has, and so on.
WHITE, SYMBOL, UPPER, LOWER, DIGIT, STOP, QUOTE, LINE, BEYOND = KINDS = range(9)
KIND = np.full(256, SYMBOL)
for kind, members in {
    WHITE: b" \t\n\x0b\x0c\r", UPPER: range(0x41, 0x5B), LOWER: range(0x61, 0x7B), DIGIT: range(0x30, 0x3A),
    STOP: b".,;:!?", QUOTE: b"'\"()-", LINE: b"\n", BEYOND: range(0x80, 0x100),
}.items():
    KIND[list(members)] = kind
#: Measures of a text: eleven of its words, and the share of each kind of bytes.
MEASURES = 11 + len(KINDS)


class Model(NamedTuple):
    """Steps of each measure, weight of each step, and the score that becomes 0.5."""

    edges: np.ndarray
    weights: np.ndarray
    cut: float


def measures(part: Slice) -> np.ndarray:
    """One row of measures for each text of a slice; those of a text without words are 0."""
    n, size = len(part.ends), np.maximum(1, part.ends - part.starts)
    document = np.repeat(np.arange(n), part.ends - part.starts)
    kinds = np.bincount(document * len(KINDS) + KIND[part.data], minlength=len(KINDS) * n).reshape(n, -1)
    found = words(part)
    count = np.bincount(found.doc, minlength=n)
    per = np.maximum(1, count)
    length = (found.end - found.start).astype(float)
    mean = np.bincount(found.doc, length, n) / per
    spread = np.sqrt(np.maximum(0, np.bincount(found.doc, length**2, n) / per - mean**2))
    share = lambda chosen: np.bincount(found.doc, chosen, n) / per
    kind_at = lambda at: KIND[part.data[at]]
    follows = np.zeros(len(found.doc), bool)
    follows[1:] = found.doc[1:] == found.doc[:-1]
    pair = found.hash + np.roll(found.hash, 1) * np.uint64(3)
    pairs = np.bincount(found.doc[follows], minlength=n)
    unlike = lambda doc, hashes, of: np.bincount(distinct(doc, hashes)[0], minlength=n) / np.maximum(1, of)
    columns = [
        np.log1p(count), mean, spread, unlike(found.doc, found.hash, count), unlike(found.doc[follows], pair[follows], pairs),
        share(length <= 3), share(length > 15), share(kind_at(found.end - 1) == SYMBOL), share(kind_at(found.end - 1) == STOP),
        share(kind_at(found.start) == UPPER), share(follows & (found.hash == np.roll(found.hash, 1))),
    ]
    return np.column_stack([*columns, kinds / size[:, None]]) * (count > 0)[:, None]


def text_measures(column: pa.Array) -> np.ndarray:
    """Measures of each text of a column; null counts as empty."""
    found = [measures(part) for part in slices(column)]
    return np.concatenate(found) if found else np.zeros((0, MEASURES))


def steps(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The number of the step that each value stands on, counted through all measures."""
    on = [np.searchsorted(edge, value, "left") for edge, value in zip(edges, values.T, strict=True)]
    return np.column_stack(on) + np.arange(len(edges)) * (edges.shape[1] + 1)


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 300) -> Model:
    """Learn from rows of measures and a 0/1 label each; with one class only, every text scores the same."""
    good, poor = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(poor):
        return Model(np.zeros((MEASURES, 0)), np.zeros(MEASURES), -1.0 if len(good) else 1.0 if len(poor) else 0.0)
    edges = np.quantile(values, np.arange(1, STEPS) / STEPS, axis=0).T
    on = steps(edges, values)
    rng = np.random.default_rng(SEED)
    first = np.r_[np.repeat(good, PAIRS), rng.choice(good, len(poor) * PAIRS)]
    second = np.r_[rng.choice(poor, len(good) * PAIRS), np.repeat(poor, PAIRS)]
    size = edges.shape[0] * STEPS
    weights, speed = np.zeros(size), np.zeros(size)
    bound = 0.5 * edges.shape[0] + 1 / len(labels)
    for i in range(rounds):
        ahead = weights + speed * (i / (i + 3))
        score = ahead[on].sum(axis=1)
        surprise = 1 / (1 + np.exp(score[first] - score[second])) / len(first)
        push = np.bincount(first, surprise, len(labels)) - np.bincount(second, surprise, len(labels))
        slope = np.bincount(on.ravel(), np.repeat(push, on.shape[1]), size) - ahead / len(labels)
        new = ahead + slope / bound
        speed, weights = new - weights, new
    return Model(edges, weights, best_cut(weights[on].sum(axis=1), labels))


def predict(model: Model, column: pa.Array) -> np.ndarray:
    """Score between 0 and 1 for each text; higher is better."""
    on = steps(model.edges, text_measures(column))
    return 1 / (1 + np.exp(model.cut - model.weights[on].sum(axis=1)))


def fit_quality(labelled: DataFrame) -> Model:
    """Learn from columns ``key``, ``text`` and ``label`` of at most ``MAX_TRAIN`` labelled texts.

    Texts may be null or empty. Without any row, every text scores 0.5.
    """

    def to_measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(list(text_measures(batch["text"])), pa.list_(pa.float64()))
            yield pa.record_batch([batch["key"], values, batch["label"]], ["key", "measures", "label"])

    def to_model(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        model = fit(np.stack(rows["measures"].to_numpy()), rows["label"].to_numpy())
        return pd.DataFrame({"edges": [model.edges.ravel()], "weights": [model.weights], "cut": [model.cut]})

    rows = labelled.select("key", "text", "label").mapInArrow(to_measures, "key string, measures array<double>, label int")
    found = rows.groupBy().applyInPandas(to_model, "edges array<double>, weights array<double>, cut double").first()
    if found is None:
        return fit(np.zeros((0, MEASURES)), np.zeros(0))
    return Model(np.array(found["edges"], float).reshape(MEASURES, -1), np.array(found["weights"]), found["cut"])


def score_quality(documents: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Add the quality of each text as column ``into``, replacing an earlier one; good texts score 0.5 and more.

    Null texts score as empty ones. Other columns and repeated rows stay as they are.
    """
    documents = documents.drop(into)
    schema = StructType([*documents.schema.fields, StructField(into, DoubleType())])

    def to_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(predict(model, batch[text]))], [*batch.schema.names, into])

    return documents.mapInArrow(to_scores, schema)


def held_out(key: str = "doc_id") -> F.Column:
    """One row in three, by the checksum of its key; the model never learns from their labels."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out())
    scored = score_quality(documents, fit_quality(labelled_texts(documents, labels, "quality", MAX_TRAIN)))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )
