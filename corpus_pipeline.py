"""From raw documents to token ids: filter, deduplicate, mix and encode.

Every stage takes ``(spark, documents, folder)`` and works on all rows that the
stage before it kept.

Null texts count as empty ones. An empty text isn't toxic, similar to nothing and holds no
repeats; the mixture takes it as often as others of its source, and it gives no pieces.
From the second stage on, a document needs an id, and of rows that repeat an id one is
kept. Other columns may hold nulls and have any names; the mixture's ``copy`` and the
encoding's ``pieces`` take the place of columns so named. Without documents every stage
returns none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm import jaccard, mixture, pieces, repeats, toxicity
from stellate.llm.tables import one_per_key, stored, table


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the classifier, fitted on the folder's labels, doesn't find toxic."""
    model = toxicity.fit_toxicity(toxicity.labelled_documents(spark, folder))
    scored = toxicity.score_toxicity(documents, model, into="toxicity_score")
    return scored.where(F.col("toxicity_score") < 0.5).select(*documents.columns)


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of similar texts."""
    documents = one_per_key(documents, "doc_id")
    classes = jaccard.jaccard_classes(documents)
    return documents.join(classes.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes and more that an earlier document, or the same one, already has."""
    documents = one_per_key(documents, "doc_id")
    kept = repeats.remove_repeats(documents).select("doc_id", F.col("kept_text").alias("text"))
    return documents.drop("text").join(kept, "doc_id").withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that sources have their target shares; ``copy`` numbers the copies."""
    return mixture.mix_sources(documents, copy="copy")


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of each text; copies of a document differ in theirs."""
    return pieces.encode_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), copy="copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("mixture", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents; each result is written and read again."""
    documents = table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), f"pipeline-{name.replace(' ', '-')}")
    return documents
