"""A second warehouse run changes recent rows only, and gives what loads of whole tables give."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stellate.plans import enrolment, golden, increments, repairs, vehicles
from stellate.plans.build import RecallBuild
from stellate.plans.common import ENROLMENT_MARK, OWNERSHIP_MARK, REPAIR_MARK
from stellate.plans.runs import WarehouseStore
from stellate.session import new_table_path

from .conftest import data_dir

CUT = "2026-05-02"


class Stop(Exception):
    pass


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def without_old(batch, stored, key, date, days):
    old = stored.where(F.col(date) < F.date_sub(F.lit("2026-06-30").cast("date"), days)).select(*key)
    return batch.join(old, list(key), "left_anti")


def whole_tables(spark, folder):
    """The enrolments after both runs, by loads that read and return whole tables."""
    b = RecallBuild(spark, folder)
    t, as_of, pair = b.tables, b.as_of, ["campaign_key", "vehicle_golden_key"]
    early = t.enrolment_extract.where(f"extract_date <= '{CUT}'")
    batch, _ = enrolment.enrolment_batch(early, t.recall_campaign, golden.vehicle_owner_lookup(b.golden), ENROLMENT_MARK)
    fact = enrolment.load_enrolments(enrolment.empty_enrolment_fact(spark), batch, as_of)
    done = repairs.load_repair_orders(repairs.empty_repair_fact(spark), b.repair_batch(REPAIR_MARK, upper=f"{CUT}T00:00:00")[0]).checkpoint()
    fact = repairs.sync_completions(fact, done, as_of).checkpoint()
    extract = without_old(t.ownership_extract, t.vehicle_ownership, ["vehicle_id", "ownership_start_date"], "ownership_start_date", 180)
    merged = vehicles.merge_ownership(t.vehicle_ownership, extract, OWNERSHIP_MARK)
    known = golden.golden_record(t.vehicle_master, merged, as_of).checkpoint()
    batch, _ = enrolment.enrolment_batch(t.enrolment_extract, t.recall_campaign, golden.vehicle_owner_lookup(known), CUT)
    fact = enrolment.load_enrolments(fact, without_old(batch, fact, pair, "enrolment_date", 90), as_of)
    later, _ = repairs.repair_batch(
        t.repair_order_changes, b.repair_registry, t.recall_campaign, b.dealer_dim, golden.vehicle_key_lookup(known), f"{CUT}T00:00:00"
    )
    done = repairs.load_repair_orders(done, without_old(later, done, ["repair_order_key"], "repair_start_date", 60))
    return repairs.sync_completions(fact, done, as_of).drop("campaign_vehicle_key")


@pytest.mark.parametrize("sf", ["odd"])
def test_two_runs_equal_loads_of_whole_tables(spark, sf):
    folder = data_dir(sf)
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    first = RecallBuild(spark, folder)
    increments.incremental_recall_run(store, first, merge_owners=False, only_recent=False, until=CUT)
    marks = {feed: store.mark(feed) for feed in ("ownership", "enrolment", "repair")}
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(store.root.removeprefix("file:")).glob("*_by_month/*/*.parquet")}
    before = files()
    # stop once the repairs are published, but before the step is recorded
    second = RecallBuild(spark, folder, batch_id=2)
    calls = []

    def interrupt(step):
        calls.append(step)
        if step == "load_repair_orders: before it is recorded" and calls.count(step) == 1:
            raise Stop(step)

    with pytest.raises(Stop):
        increments.incremental_recall_run(store, second, interrupt=interrupt)
    refused = store.rejects().where("batch_id = 2").select("reject_id", "reject_reason")
    stopped = bag(refused)
    result = increments.incremental_recall_run(store, second, interrupt=interrupt)
    assert bag(result.drop("campaign_vehicle_key")) == bag(whole_tables(spark, folder))
    assert bag(refused) == stopped
    tables = store.rejects().where("reject_reason = 'OUTSIDE_MATCH_WINDOW'").groupBy("source_table").count().collect()
    assert {"FACT_CAMPAIGN_VEHICLE", "FACT_RECALL_REPAIR_ORDERS"} <= {r["source_table"] for r in tables}
    assert set(before.items()) & set(files().items()), "months without changes are left as they were"
    assert result.select("campaign_vehicle_key").distinct().count() == result.count()
    assert {r["status"] for r in store.batch_log().collect()} == {"SUCCESS"}
    # the same feed rows once more, as a third batch
    once = bag(result)
    for feed, mark in marks.items():
        store.set_mark(feed, mark)
    again = increments.incremental_recall_run(store, RecallBuild(spark, folder, batch_id=3))
    assert bag(again) == once
