"""The stored lineage equals one built anew after every run, and only months with changed rows are written."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stellate.plans import dealers, lineage
from stellate.plans.build import RecallBuild
from stellate.plans.increments import ENROLMENTS, REPAIRS, incremental_recall_run, read_monthly
from stellate.plans.lineage_refresh import _version, differing, read_lineage, refresh_lineage
from stellate.plans.runs import WarehouseStore, run_dealer_load
from stellate.session import new_table_path

from .conftest import data_dir

CUT = "2026-05-02"


def by_pair(df):
    rows = defaultdict(Counter)
    for r in df.select(*lineage.LINEAGE_COLUMNS).collect():
        rows[r["campaign_key"], r["vehicle_golden_key"]][tuple(r)] += 1
    return rows


def anew(store, build):
    dim = store.read("dealer_dim")
    return lineage.execution_lineage(
        read_monthly(store, ENROLMENTS), build.tables.recall_campaign, store.read("vehicle_golden"), read_monthly(store, REPAIRS), dim, dealers.dealer_parents(dim)
    )


def test_refreshed_lineage_equals_a_new_one(spark):
    folder = data_dir("odd")
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    first = RecallBuild(spark, folder)
    first.dealer_dim = run_dealer_load(store, first, until=CUT)
    incremental_recall_run(store, first, merge_owners=False, only_recent=False, until=CUT)
    before = by_pair(refresh_lineage(store, first))
    assert before == by_pair(anew(store, first))
    months = _version(store)["months"]

    second = RecallBuild(spark, folder, batch_id=2)
    second.dealer_dim, second.repair_registry = run_dealer_load(store, second), first.repair_registry
    incremental_recall_run(store, second)
    # One dealer moves to another parent: its repairs' rows change though no enrolment or repair does.
    dim = store.read("dealer_dim")
    moved = read_monthly(store, REPAIRS).join(dim.filter("is_current"), "dealer_key").agg(F.min("dealer_id")).first()[0]
    parent = F.when(F.col("dealer_id") == moved, F.lit("moved to this parent")).otherwise(F.col("parent_dealer_id"))
    store.publish("dealer_dim", dim.withColumn("parent_dealer_id", parent))
    result = refresh_lineage(store, second)
    after = by_pair(result)
    assert after == by_pair(anew(store, second))
    changed = {(r[0], r[1]): r[2] for r in result.select("campaign_key", "vehicle_golden_key", "changed_in_run").distinct().collect()}
    assert changed == {pair: 1 if before.get(pair) == rows else 2 for pair, rows in after.items()}
    assert any(row[-1] == "moved to this parent" for rows in after.values() for row in rows)
    assert set(months.items()) & set(_version(store)["months"].items()), "months without changes keep their files"

    once = Counter(map(tuple, result.collect()))
    months = _version(store)["months"]
    refresh_lineage(store, RecallBuild(spark, folder, batch_id=3))
    assert Counter(map(tuple, read_lineage(store).collect())) == once
    assert _version(store)["months"] == months


def test_differing_counts_repeated_rows(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, None), (4, "d")], "k int, v string")
    assert {r["k"] for r in differing(old, new, ["k", "v"], ["k"]).collect()} == {1, 3, 4}
