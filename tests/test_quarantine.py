"""What a warehouse run refuses is logged once and whole, and loads again when its cause is gone."""

from collections import Counter

from stellate.plans.build import RecallBuild
from stellate.plans.common import reference_sql
from stellate.plans.reprocess import replay_repair_rejects
from stellate.plans.runs import WarehouseStore, recall_warehouse_refresh, run_dealer_load, run_repair_load
from stellate.session import new_table_path

from .compare import duckdb_rows
from .conftest import data_dir


def test_a_second_replay_changes_nothing(spark):
    b = RecallBuild(spark, data_dir("odd"))
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    b.dealer_dim = run_dealer_load(store, b, until="2024-12-31")
    first = run_repair_load(store, b).count()
    run_dealer_load(store, b)
    logged = store.rejects().count()

    def state():
        return (
            Counter(map(tuple, store.read("repair_fact").collect())), Counter(map(tuple, store.read("enrolments").collect())),
            Counter(map(tuple, store.rejects().select("reject_id", "reprocessed_flag", "reprocessed_at").collect())),
        )

    fact = replay_repair_rejects(store, b)
    once, marked = state(), store.rejects().where("reprocessed_flag")
    assert marked.count() == fact.count() - first > 0 and store.rejects().count() == logged
    assert marked.where("reject_reason not like '%DEALER unknown%'").isEmpty()
    replay_repair_rejects(store, b)
    assert state() == once


def test_refresh_logs_every_refused_row_once(spark):
    folder = data_dir("odd")
    b = RecallBuild(spark, folder)
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    recall_warehouse_refresh(store, b)
    log = store.rejects()
    _, broken = duckdb_rows(folder, f"""
        SELECT coalesce(repair_order_id, '<null>') || ': ' || to_json(errors) FROM ({reference_sql("quarantine_repair_changes")})
        WHERE NOT coalesce(try_strptime(replace(last_modified_date, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') <= TIMESTAMP '2024-01-01', false)""")
    repairs = Counter(r["reject_reason"] for r in log.where("source_table = 'FACT_RECALL_REPAIR_ORDERS'").collect())
    unknown = {r for r in repairs if r.partition(": ")[2].startswith(('["CAMPAIGN', '["DEALER u', '["VEHICLE'))}
    assert Counter({r: n for r, n in repairs.items() if r not in unknown}) == Counter(r[0] for r in broken)
    loaded = {r["repair_order_id"] for r in store.read("repair_key_registry").join(store.read("repair_fact"), "repair_order_key").collect()}
    assert unknown and all(repairs[r] == 1 and r.partition(": ")[0] not in loaded for r in unknown)
    _, steps = duckdb_rows(folder, """
        SELECT count(*) FROM enrolment_extract WHERE NOT coalesce(
            CASE WHEN regexp_full_match(extract_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(extract_date, '%Y-%m-%d') END <= DATE '2024-01-01', false)""")
    counts = {r["step"]: r for r in store.batch_log().collect()}
    assert counts["load_enrolments"]["rows_extracted"] == steps[0][0]
    for step in ("stage_dealers", "merge_ownership", "load_enrolments", "load_repair_orders"):
        row = counts[step]
        assert row["rows_extracted"] == row["rows_loaded"] + row["rows_rejected"] + row["rows_superseded"] and row["rows_superseded"] >= 0
    tables = {r["source_table"]: r["count"] for r in log.groupBy("source_table").count().collect()}
    assert tables == {
        "STG_DEALER_MASTER": counts["stage_dealers"]["rows_rejected"], "PKG_MERGE_VEHICLE_GOLDEN": counts["golden_record"]["rows_rejected"],
        "FACT_CAMPAIGN_VEHICLE": counts["load_enrolments"]["rows_rejected"], "FACT_RECALL_REPAIR_ORDERS": sum(repairs.values()),
    }
