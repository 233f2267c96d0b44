"""The streamed filter audit equals a plain one, on documents made up for the tests."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from stellate.llm import filter_audit
from stellate.llm.filter_audit import count_failures, order_report
from ..conftest import data_dir

DOCUMENTS = "doc_id long, text string, lang string, slice long"
LABELS = "doc_id long, quality int, toxic int"


def failures(rows):
    """Letters of the filters that each row fails."""
    for key, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield "".join(letter for letter, failed in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), any(k < key and (t or "") == text for k, t, *_ in rows),
        ], strict=True) if failed)


def plain_report(rows, labels):
    good, toxic = {k for k, q, _ in labels if q == 1}, {k for k, _, t in labels if t == 1}
    want, shapley = {}, Counter()
    failed = list(failures(rows))
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, failed, strict=True) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [k for k, f in left if letter in f]
                left = [(k, f) for k, f in left if letter not in f]
                fails = [f for _, f in own if letter in f]
                shapley[part, letter] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), len(fails) - len(gone), fails.count(letter), sum(k in good for k in gone), sum(k in toxic for k in gone)
                ]
    return {(*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


def made_up(seed):
    rng = np.random.default_rng(seed)
    texts = [None, "", " ", "one\x0btwo\x1fthree", "A" * 10, "#", "é " * 300, "word " * 100_000]
    texts += [" ".join(rng.choice([f"w{i}" for i in range(400)] + ["ABC", "a|b"] * int(i % 3 == 0), 230)) for i in range(9)]
    keys = rng.permutation(120)
    rows = [(int(k), texts[rng.integers(len(texts)) if i % 3 else 9], [None, "", "en", "de"][rng.integers(4)], 0) for i, k in enumerate(keys)]
    return [*rows, rows[5], rows[6]], [(i, int(rng.integers(2)) or None, int(rng.integers(2))) for i in range(0, 120, 2)]


@pytest.mark.parametrize("files, batches", [(1, 4), (6, 6), (6, 2)])
def test_audit_equals_a_plain_one(spark, tmp_path, files, batches):
    rows, labels = made_up(files + batches)
    for i in range(files):
        spark.createDataFrame(rows[i::files], DOCUMENTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "documents"))
    marks = spark.createDataFrame(labels, LABELS)
    found = order_report(count_failures(spark, str(tmp_path / "documents"), marks, batches=batches), "ABCDE").collect()
    want = plain_report(rows, labels)
    assert len(found) == len(want) == 3 * 600 and {tuple(r) for r in found} == want


def test_smaller_ids_in_later_files_take_counts_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filter_audit, "TEXTS", 1)
    where, state = str(tmp_path / "documents"), str(tmp_path / "state")
    rows, none = [(9, "same", "en", 0), (5, "same", "de", 0), (7, "same", "en", 0)], spark.createDataFrame([], LABELS)
    for i, row in enumerate(rows, 1):
        spark.createDataFrame([row], DOCUMENTS).coalesce(1).write.mode("append").parquet(where)
        found = {(r["part"], r["failed"]): r["documents"] for r in count_failures(spark, where, none, folder=state).collect()}
        assert found == Counter((r[2], f) for r, f in zip(rows[:i], failures(rows[:i]), strict=True))


def test_report_of_a_table_in_one_file(spark):
    folder = data_dir("sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    found = filter_audit.document_filters(spark, folder).collect()
    rows = [tuple(r) for r in documents.select("doc_id", "text", "lang").orderBy("doc_id").collect()]
    assert {tuple(r) for r in found} == plain_report(rows, [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "documents"))
    counted = count_failures(spark, str(tmp_path / "documents"), spark.createDataFrame([], LABELS))
    assert order_report(counted, "ABCDE").count() == 0
