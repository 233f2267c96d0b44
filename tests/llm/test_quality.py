"""Quality scores on texts made up for the tests."""

import numpy as np
import pytest

from stellate.llm import quality
from stellate.llm.labelled import best_cut, labelled_texts

from ..conftest import data_dir


def made_up(n, seed):
    """Plain sentences, and poor texts of capitals, symbols or repeats."""
    rng = np.random.default_rng(seed)
    syllables = ["an", "ber", "co", "dis", "el", "fur", "go", "hin"]
    rows = []
    for i in range(n):
        text = ["".join(rng.choice(syllables, rng.integers(1, 5))) for _ in range(rng.integers(3, 200))]
        poor = i % 5 == 0
        if poor:
            text = [[w.upper() + "!!" for w in text], [w + "&&&" for w in text], text[:1] * 60][i // 5 % 3]
        rows.append((i, " ".join(text) + ".", 0 if poor else 1))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = spark.createDataFrame(made_up(900, 1), "doc_id long, text string, quality int")
    model = quality.fit_quality(labelled_texts(rows, rows.select("doc_id", "quality"), "quality", 500))
    unseen = made_up(300, 2) + [(900, None, -1), (901, "", -1), (902, " \n", -1), (903, "x" * 3_000_000, -1), (904, "a b. " * 500_000, -1)]
    frame = spark.createDataFrame([(*r, "old", r[0]) for r in unseen], "doc_id long, text string, quality int, score string, label long")
    found = quality.score_quality(frame, model).toPandas()
    assert list(found.columns) == ["doc_id", "text", "quality", "label", "score"] and len(found) == len(unseen)
    assert found.score.between(0, 1).all() and found[found.doc_id.between(900, 902)].score.nunique() == 1
    known = found[found.quality >= 0]
    assert ((known.score >= 0.5) == (known.quality == 1)).mean() > 0.97


@pytest.mark.parametrize("label", [None, 0, 1])
def test_without_both_classes_every_text_scores_the_same(spark, label):
    rows = spark.createDataFrame([(1, "one", label), (2, None, label)], "doc_id long, text string, quality int")
    model = quality.fit_quality(labelled_texts(rows, rows.select("doc_id", "quality"), "quality", 9))
    scores = {r["score"] for r in quality.score_quality(rows, model).collect()}
    assert len(scores) == 1 and (scores.pop() >= 0.5) == (label != 0)
    assert quality.score_quality(rows.limit(0), model).count() == 0


def test_cut_lies_between_the_classes_and_never_between_equal_scores():
    assert best_cut(np.array([1.0, 2, 5, 6]), np.array([0, 0, 1, 1])) == 3.5
    scores, labels = np.array([1.0, 3, 3, 3, 4]), np.array([0, 0, 0, 1, 1])
    assert best_cut(scores, labels) in (2, 3.5)


def test_document_quality(spark):
    folder = data_dir("sf0.01")
    found = quality.document_quality(spark, folder)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    unseen = found.where("held_out").join(labels, "doc_id").toPandas()
    assert (unseen.predicted == unseen.quality).mean() > 0.95
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
