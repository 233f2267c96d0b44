"""Stages of the corpus pipeline on documents made up for the tests, with nulls, copies and clashing column names."""

import numpy as np
import pytest

import corpus_pipeline

from ..conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, document_hash int, pieces int, id string, a double"


def text(seed, n=80):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 10**6, n))


PASSAGE = text(1, 60)
ROWS = [
    (1, None), (2, ""), (3, " "), (4, text(4)), (5, text(4)), (6, text(6) + " end"), (7, text(6) + " fin"), (7, text(6) + " fin"),
    (8, text(8) + " " + PASSAGE), (9, text(9) + " " + PASSAGE + " " + text(10)), (10, "x" * 2_000_000), (None, "no id"), (11, "you zzbad person"),
]


@pytest.fixture
def documents(spark):
    return spark.createDataFrame([(k, t, None, "s" if (k or 0) % 2 else None, None, "c", 1, 2, None, 0.5) for k, t in ROWS], SCHEMA)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, documents, name, stage):
    assert stage(spark, documents.limit(0), data_dir("sf0.001")).count() == 0


def test_filters_keep_one_clean_document_of_each_kind(spark, documents):
    folder = data_dir("sf0.001")
    clean = corpus_pipeline.drop_toxic(spark, documents, folder)
    assert clean.columns == documents.columns and clean.count() == len(ROWS)
    kept = corpus_pipeline.drop_near_copies(spark, clean, folder)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 6, 8, 9, 10, 11]


def test_repeats_are_cut_and_the_rest_stays(spark, documents):
    cut = corpus_pipeline.cut_repeats(spark, documents, data_dir("sf0.001"))
    assert cut.columns == documents.columns
    found = {r["doc_id"]: r for r in cut.collect()}
    assert len(found) == cut.count() == 11 and found[1]["text"] == "" and found[5]["text"] == "" and found[8]["text"] == ROWS[8][1]
    assert found[9]["text"].startswith(text(9)) and found[9]["text"].endswith(text(10)) and PASSAGE not in found[9]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


def test_mixed_documents_are_encoded_copy_by_copy(spark, documents):
    mixed = corpus_pipeline.mix(spark, documents, data_dir("sf0.001"))
    assert sorted(mixed.columns) == sorted(documents.columns)
    encoded = corpus_pipeline.encode(spark, mixed, data_dir("sf0.001"))
    assert encoded.columns[-1] == "pieces" and len(set(encoded.columns)) == len(encoded.columns)
    rows = encoded.collect()
    assert len(rows) == mixed.count() > 0 and all((r["pieces"] is None) == (r["text"] is None) for r in rows)


def test_whole_pipeline(spark):
    done = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert done.columns[-2:] == ["copy", "pieces"] and done.count() == done.select("doc_id", "copy").distinct().count() > 100
