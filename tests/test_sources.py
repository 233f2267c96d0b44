"""Landed CSV reading and table publishing on files the tests write themselves."""

import os
import tempfile

from pyspark.sql import functions as F

from stellate.sources.landing import files_after, read_landing
from stellate.sources.tables import current_state, publish, read_published, write_slot

COLS = ["dealer_id", "dealer_name", "address_line_2", "load_date"]


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_landed_csv_round_trip(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    header = ",".join(COLS) + "\n"
    # quoted newline, doubled quotes, NULL against '', padded text, non-Latin letters
    write(root, "2024/01/02/dealer_master_20240102.csv",
          header + '"D1","Müller ""Auto""","line\nbreak","2024-01-02"\n"D2","",,"2024-01-02"\n"\t D3 ","東京",,"2024-01-02"\n')
    write(root, "2020/01/01/dealer_master_20200101.csv", header + '"D4","on the mark",,"2020-01-01"\n')
    write(root, "adhoc/dealer_master_latest.csv", header + '"D5","undated",,"2024-01-01"\n')
    df = read_landing(spark, root, COLS)
    kept = files_after(df, "2020-01-01")
    got = sorted(tuple(r) for r in kept.collect())
    f = "2024/01/02/dealer_master_20240102.csv"
    assert got == sorted([
        ("D1", 'Müller "Auto"', "line\nbreak", "2024-01-02", f),
        ("D2", "", None, "2024-01-02", f),
        ("\t D3 ", "東京", None, "2024-01-02", f),
    ])
    assert df.count() == 5


def test_publish_switches_atomically_and_slots_replace(spark):
    root = tempfile.mkdtemp(prefix="table-")
    assert read_published(spark, root) is None
    first = publish(spark.range(3), root)
    assert current_state(spark, root) == first
    publish(spark.range(5).withColumn("x", F.lit(1)), root)
    assert read_published(spark, root).count() == 5
    log = tempfile.mkdtemp(prefix="log-")
    for _ in range(2):
        write_slot(spark.range(4).withColumn("batch_id", F.lit(7)), log, {"batch_id": 7})
    write_slot(spark.range(2).withColumn("batch_id", F.lit(8)), log, {"batch_id": 8})
    counts = {r["batch_id"]: r["count"] for r in spark.read.parquet(log).groupBy("batch_id").count().collect()}
    assert counts == {7: 4, 8: 2}
