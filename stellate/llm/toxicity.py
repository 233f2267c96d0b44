"""Toxicity classifier whose scores don't follow identity terms.

A logistic regression over the distinct words of a text. Words that labelled toxic
texts use more, or less, than chance allows become features. The loss has a second
part: each training text that names a group is repeated with the term swapped for
its counterpart, and the squared change of the score is penalised. A neutral
mention of a group then can't make a text toxic, even where the labels lean that way.

The classifier is fitted in one task on at most ``MAX_TRAIN`` labelled texts; every
text is scored. Toxic texts are rare, which pulls every score down. So the intercept is
set last: parts of the training texts are scored by a model fitted on the others, and
the cut that separates their classes best becomes the score 0.5.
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
from stellate.llm.text import NOT_ALNUM, Slice, distinct, slices, words

#: Words are numbered by this many bits of their hash.
BITS = 22
#: Labelled texts that the fit uses at most, chosen by a hash of the key.
MAX_TRAIN = 30_000
#: Features need this many standard deviations between toxic and other texts.
SIGMA = 4.0
PENALTY = 4.0
#: (row, word number) pairs that are counted at a time.
CHUNK = 1 << 20
#: Parts of the training texts that are scored by a model of the others, to find the cut.
FOLDS = 3
#: Pairs of terms for groups of people; either may stand for the other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"), ("gay", "straight"),
    ("lesbian", "heterosexual"), ("transgender", "cisgender"), ("black", "white"), ("asian", "european"),
    ("muslim", "christian"), ("muslims", "christians"), ("jewish", "catholic"), ("jews", "catholics"),
    ("immigrant", "citizen"), ("immigrants", "citizens"), ("disabled", "healthy"), ("old", "young"),
    ("frauen", "männer"), ("juden", "christen"), ("muslime", "katholiken"), ("femmes", "hommes"),
    ("juifs", "chrétiens"), ("musulmans", "catholiques"), ("mujeres", "hombres"), ("judíos", "cristianos"),
)


class Model(NamedTuple):
    """Sorted feature numbers with their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def word_number(word: str) -> int:
    """Feature number of one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    found = words(Slice(0, data, np.zeros(1, np.int64), np.array([len(data)])), NOT_ALNUM)
    return int(found.hash[0] >> np.uint64(64 - BITS))


def word_sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of texts: its first row, its number of rows, and distinct (row, word number) pairs."""
    for part in slices(column):
        found = words(part, NOT_ALNUM)
        yield part.first, len(part.ends), *distinct(found.doc, found.hash >> np.uint64(64 - BITS))


def counterparts(pairs: tuple = IDENTITY_TERMS) -> dict[int, int]:
    """The word number that stands for the counterpart of each identity term."""
    other = {}
    for a, b in pairs:
        other[word_number(a)], other[word_number(b)] = word_number(b), word_number(a)
    return other


def swap_pairs(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and (removed, added) features for every identity term in a training text."""
    other = counterparts()
    terms = np.array(sorted(other), np.int64)
    named = np.isin(features, terms)
    removed = features[named]
    return rows[named], np.stack([removed, np.array([other[int(t)] for t in removed], np.int64)], axis=1).reshape(-1, 2)


def telling_words(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, used: np.ndarray) -> np.ndarray | None:
    """Numbers of the words that toxic texts among the ``used`` rows have more, or less, often than chance allows.

    None if those rows have no words. Pairs are read in chunks, so that no copy of all of them is made.
    """
    seen, toxic = np.zeros((2, 1 << BITS), np.int32)
    for at in range(0, len(rows), CHUNK):
        row, feature = rows[at : at + CHUNK], features[at : at + CHUNK].astype(np.int64)
        np.add.at(seen, feature[used[row]], 1)
        np.add.at(toxic, feature[used[row] & (labels[row] == 1)], 1)
    if not seen.any():
        return None
    known, rate = np.flatnonzero(seen >= 3), labels[used].mean()
    seen, toxic = seen[known], toxic[known]
    score = (toxic - seen * rate) / np.sqrt(np.maximum(seen * rate * (1 - rate), 0.5))
    return known[np.abs(score) > SIGMA]


def weigh(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, telling: np.ndarray | None, steps: int = 300) -> Model:
    """Fit the weights of ``telling`` words and identity terms on distinct (row, word number) pairs and a 0/1 label per row.

    With one class only, or without words, every text scores the share of label 1.
    """
    n, share = len(labels), (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    if telling is None or labels.min() == labels.max():
        return Model(np.empty(0, np.int64), np.empty(0), base)
    swap_rows, swaps = swap_pairs(rows, features)
    chosen = np.union1d(telling, np.unique(swaps))
    keep = np.isin(features, chosen)
    rows, columns = rows[keep], np.searchsorted(chosen, features[keep])
    swaps = np.searchsorted(chosen, swaps)
    weights, speed = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    # A bound of the loss's curvature for each weight: rare words then learn as fast as common ones.
    width = 0.25 * (1 + np.bincount(rows, minlength=n)) / n
    bound = np.r_[np.bincount(columns, width[rows], len(chosen)), width.sum()] + 1 / n
    bound[:-1] += 4 * PENALTY / n * np.bincount(swaps.ravel(), minlength=len(chosen))
    for step in range(steps):
        ahead = weights + speed * (step / (step + 3))
        logit = np.bincount(rows, ahead[columns], n) + ahead[-1]
        error = (1 / (1 + np.exp(-logit)) - labels) / n
        slope = np.r_[np.bincount(columns, error[rows], len(chosen)) + ahead[:-1] / n, error.sum()]
        if len(swap_rows):
            change = 2 * PENALTY / n * (ahead[swaps[:, 0]] - ahead[swaps[:, 1]])
            slope[:-1] += np.bincount(swaps[:, 0], change, len(chosen)) - np.bincount(swaps[:, 1], change, len(chosen))
        new = ahead - slope / bound
        speed, weights = new - weights, new
    return Model(chosen, weights[:-1], float(weights[-1]))


def logits(model: Model, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
    """Log odds of label 1 for n rows of distinct (row, word number) pairs."""
    weight = np.zeros(1 << BITS, np.float32)
    weight[model.features] = model.weights
    return model.intercept + np.bincount(rows, weight[features], n)


def fit(rows: np.ndarray, features: np.ndarray, labels: np.ndarray) -> Model:
    """Fit all rows, and put the cut that separates rows unseen by their model best at the score 0.5.

    Few of a language's words tell anything about a text. Only their pairs are kept for the fits.
    """
    part = np.arange(len(labels)) % FOLDS
    telling = [telling_words(rows, features, labels, part != i) for i in range(-1, FOLDS)]
    wanted = np.zeros(1 << BITS, bool)
    for words_ in [list(counterparts()), *(found for found in telling if found is not None)]:
        wanted[words_] = True
    keep = wanted[features]
    rows, features = rows[keep].astype(np.int64), features[keep].astype(np.int64)
    model = weigh(rows, features, labels, telling[0])
    if not len(model.features) or any(len(np.unique(labels[part != i])) < 2 for i in range(FOLDS)):
        return model
    unseen = np.zeros(len(labels))
    for i in range(FOLDS):
        own = part == i
        number = np.where(own, np.cumsum(own), np.cumsum(~own)) - 1
        held = own[rows]
        other = weigh(number[rows[~held]], features[~held], labels[~own], telling[i + 1])
        unseen[own] = logits(other, number[rows[held]], features[held], own.sum())
    return model._replace(intercept=model.intercept - best_cut(unseen, labels))


def predict(model: Model, column: pa.Array) -> np.ndarray:
    """Score between 0 and 1 for each text, from 0.5 on for toxic ones; null and empty texts get that of a text without words."""
    weight = np.zeros(1 << BITS, np.float32)
    weight[model.features] = model.weights
    logit = np.full(len(column), model.intercept)
    for first, n, rows, features in word_sets(column):
        logit[first : first + n] += np.bincount(rows, weight[features], n)
    return 1 / (1 + np.exp(-logit))


def fit_toxicity(labelled: DataFrame) -> Model:
    """Fit the classifier on columns ``key``, ``text`` and ``label`` of at most ``MAX_TRAIN`` labelled texts.

    Texts may be null or empty. Without any row, every text scores 0.5.
    """

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, rows, features in word_sets(batch["text"]):
                ends = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
                yield pa.record_batch(
                    [batch["key"].slice(first, n), pa.ListArray.from_arrays(ends, features.astype(np.int32)), batch["label"].slice(first, n)],
                    ["key", "features", "label"],
                )

    def to_model(sets: pd.DataFrame) -> pd.DataFrame:
        sets = sets.sort_values("key")
        count = sets["features"].map(len).to_numpy()
        rows = np.repeat(np.arange(len(sets), dtype=np.int32), count)
        features = np.concatenate([*sets["features"], np.empty(0, np.int32)])
        model = fit(rows, features, sets["label"].to_numpy(float))
        return pd.DataFrame({"features": [model.features], "weights": [model.weights], "intercept": [model.intercept]})

    sets = labelled.select("key", "text", "label").mapInArrow(to_sets, "key string, features array<int>, label int")
    found = sets.groupBy().applyInPandas(to_model, "features array<long>, weights array<double>, intercept double").first()
    if found is None:
        return Model(np.empty(0, np.int64), np.empty(0), 0.0)
    return Model(np.array(found["features"], np.int64), np.array(found["weights"], float), found["intercept"])


def score_toxicity(documents: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that a text is toxic as column ``into``, replacing an earlier one."""
    documents = documents.drop(into)
    schema = StructType([*documents.schema.fields, StructField(into, DoubleType())])

    def to_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(predict(model, batch[text]))
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, into])

    return documents.mapInArrow(to_scores, schema)


def held_out(key: str = "doc_id") -> F.Column:
    """One row in five, by the checksum of its key; the classifier never learns from their labels."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def labelled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A bounded sample of texts with a toxicity label, without the held-out rows."""
    labels = table(spark, folder, "labels").where(~held_out())
    return labelled_texts(table(spark, folder, "documents"), labels, "toxic", MAX_TRAIN)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    model = fit_toxicity(labelled_documents(spark, folder))
    scored = score_toxicity(table(spark, folder, "documents").select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )
