"""What each filter removes from a corpus, alone and in every order, and what it costs.

Documents are read as a stream of files, in a few micro-batches, and counted by part
of the corpus and by the set of filters that they fail. Most filters look at one text.
The filter for copies doesn't: a document fails it if a smaller id has the same text,
which may arrive later. The stream therefore keeps the smallest id of every text as
state. When a smaller one arrives, the document counted before is taken back from its
counter and counted anew, as a copy. A stopped audit goes on from its checkpoint.

Filters that fail the same documents can't both take the credit. The counters give the
report for every order of the filters, and each filter's Shapley value: what it removes,
summed over all orders.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stellate.llm.tables import table
from stellate.session import empty_frame, new_table_path
from stellate.sources.tables import append_version, exists, latest_version

#: Micro-batches that the files are read in.
BATCHES = 4
#: Texts whose state is kept together, on average.
TEXTS = 4096
#: Name of the filter for copies.
COPIES = "E"

_TEXT = ["one", "two"]
_COUNTER = ["part", "failed", "good", "toxic"]
_ROW = "slice long, one long, two long, id long, part string, failed string, good boolean, toxic boolean, documents long, copy boolean"
_CHANGE = "part string, failed string, good boolean, toxic boolean, documents long"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on one text: short, repetitive, many capitals, and symbols of markup or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def combine(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count equal rows, and mark those whose text a smaller id of the same batch has.

    However often a text occurs, few rows of it are left to be shuffled. Marked rows no
    longer need the state of their text, so they are spread over all slices.
    """
    for rows in batches:
        rows["copy"] = rows["id"] > rows.groupby(_TEXT)["id"].transform("min")
        copies = rows[rows["copy"]].groupby(_COUNTER, as_index=False).agg({"slice": "first", "one": "first", "two": "first", "id": "first", "documents": "sum"})
        first = rows[~rows["copy"]].groupby(["slice", *_TEXT, "id", *_COUNTER], as_index=False)["documents"].sum()
        yield pd.concat([first.assign(copy=False), copies.assign(copy=True)])[rows.columns]


def count_texts(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters by new rows of a slice of all texts; the state holds each text's rows of its smallest id."""
    rows = pd.concat(list(batches))
    copies, new = rows[rows["copy"]], rows[~rows["copy"]]
    held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new.iloc[:0]
    texts = pd.concat([held.assign(old=True), new.assign(old=False)])
    later = texts["id"] > texts.groupby(_TEXT)["id"].transform("min")
    back = texts[later & texts["old"]]
    changes = [
        texts[~later & ~texts["old"]],
        back.assign(documents=-back["documents"]),
        *[part.assign(failed=part["failed"] + COPIES) for part in (texts[later], copies)],
    ]
    kept = pa.Table.from_pandas(texts[~later].drop(columns=["old", "copy", "slice"]), preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, kept.schema) as writer:
        writer.write_table(kept)
    state.update((sink.getvalue().to_pybytes(),))
    yield pd.concat(changes).groupby(_COUNTER, as_index=False)["documents"].sum()


def count_failures(
    spark: SparkSession, path: str, labels: DataFrame, filters: Mapping[str, Column] | None = None, key: str = "doc_id", text: str = "text",
    part: str = "lang", batches: int = BATCHES, folder: str | None = None,
) -> DataFrame:
    """Documents by ``part``, filters that they fail (their letters), ``good`` and ``toxic`` label.

    ``path`` is a Parquet table. ``filters`` are conditions on its columns, by letter;
    by default those of :func:`text_filters`. Null texts count as empty and null parts as
    ''. Unlabelled documents are neither good nor toxic, and rows without a key can't be
    ordered, so their key counts as the greatest. Rows that repeat a key and a text are
    no copies of each other. ``folder`` keeps the stream's state: with the one of an
    earlier run, only files that are new since then are read.
    """
    stored = spark.read.parquet(path)
    folder = folder or new_table_path(spark, "filter-audit")
    if filters is None:
        filters = text_filters(F.coalesce(F.col(text), F.lit("")))
    marks = labels.groupBy(F.col(key).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    if latest_version(spark, f"{folder}/slices") is None:  # the state is keyed by slice, so their number stays as it was first
        append_version(spark, f"{folder}/slices", str(1 + stored.count() // TEXTS))
    slices = int(latest_version(spark, f"{folder}/slices"))
    paths, (parent, _, name) = stored.inputFiles(), path.rstrip("/").rpartition("/")
    if [p.rpartition("/")[2] for p in paths] == [name]:  # a stream takes a single file only by a pattern
        path = f"{parent}/{{{name}}}"
    files = spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", max(1, -(-len(paths) // batches))).parquet(path)
    failed = F.concat(*[F.when(condition, letter).otherwise("") for letter, condition in filters.items()])
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = files.select(
        F.xxhash64(whole).alias("one"), F.xxhash64(F.lit(1), whole).alias("two"), F.coalesce(F.col(key), F.lit((1 << 63) - 1)).alias("id"),
        F.coalesce(F.col(part), F.lit("")).alias("part"), failed.alias("failed"),
    ).join(marks, "id", "left")
    rows = rows.select(
        F.pmod("one", F.lit(slices)).alias("slice"), *_TEXT, "id", "part", "failed", *[F.coalesce(m, F.lit(False)).alias(m) for m in ("good", "toxic")],
        F.lit(1).cast("long").alias("documents"), F.lit(False).alias("copy"),
    ).mapInPandas(combine, _ROW)
    spread = F.when(F.col("copy"), F.pmod(F.xxhash64("id"), F.lit(slices))).otherwise(F.col("slice"))
    changes = rows.withColumn("slice", spread).groupBy("slice").applyInPandasWithState(
        count_texts, _CHANGE, "texts binary", "append", GroupStateTimeout.NoTimeout
    )
    writer = changes.writeStream.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
    writer.format("parquet").outputMode("append").start(f"{folder}/changes").awaitTermination()
    if not exists(spark, f"{folder}/changes"):
        return empty_frame(spark, _CHANGE)
    counted = spark.read.schema(_CHANGE).parquet(f"{folder}/changes").groupBy(*_COUNTER).agg(F.sum("documents").alias("documents"))
    return counted.where("documents <> 0")


def order_report(counted: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of the filters and step in it, from the counters of :func:`count_failures`.

    ``kept`` are the documents left after the step and ``removed`` those it removes;
    ``redundant`` fail its filter but are gone already, ``unique_fails`` fail no other.
    ``good_lost`` and ``toxic_lost`` are labelled documents among the removed.
    """
    orders = F.explode(F.array(*[F.lit("".join(order)) for order in permutations(letters)]))
    steps = counted.withColumn("filter_order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    own, before = F.expr("substring(filter_order, step, 1)"), F.expr("left(filter_order, step - 1)")
    fails, gone = F.contains("failed", own), F.expr("translate(left(filter_order, step - 1), failed, '')") != before
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0))
    size = 1
    for i in range(2, len(letters) + 1):
        size *= i
    share = F.when(fails, F.expr(f"documents * ({size} div length(failed))")).otherwise(0)
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == own).alias("unique_fails"), total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"), F.sum(share).alias("shapley"),
    )


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Report of five filters over all documents, by language."""
    counted = count_failures(spark, f"{folder}/documents.parquet", table(spark, folder, "labels"))
    return order_report(counted, "ABCDE")
