"""Approximate reports stay within their stated error of the exact answer."""

from pyspark.sql import functions as F

from stellate.plans import jobs, reports
from stellate.plans.common import RecallTables

from .conftest import data_dir


def test_distinct_vehicle_estimate_within_tolerance(spark):
    changes = RecallTables(spark, data_dir("sf0.01")).repair_order_changes
    est = {r["campaign_id"]: (r["exact_changes"], r["approx_vehicles"]) for r in reports.approx_vehicles_per_campaign(changes).collect()}
    exact = changes.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("vehicle_id").alias("v")).collect()
    assert len(est) == len(exact)
    for r in exact:
        n, v = est[r["campaign_id"]]
        assert n == r["n"]
        if r["v"] < 100:
            assert v == r["v"]
        else:
            assert abs(v - r["v"]) <= 0.05 * r["v"]


def test_distinct_estimate_exact_for_small_groups(spark):
    df = spark.createDataFrame([(g, f"v{i}") for g in range(30) for i in range(g * 3)] + [(99, None)], "campaign_id int, vehicle_id string")
    out = reports.approx_vehicles_per_campaign(df).collect()
    assert all(r["approx_vehicles"] == (0 if r["campaign_id"] == 99 else r["campaign_id"] * 3) for r in out)


def test_quantiles_within_rank_tolerance(spark):
    fact = jobs.load_repair_orders_job(spark, data_dir("sf0.01"))
    q = {r["campaign_key"]: r for r in reports.approx_repair_days_quantiles(fact).collect()}
    done = fact.filter((F.col("repair_status") == "COMPLETED") & F.col("business_days_taken").isNotNull())
    values = {}
    for r in done.select("campaign_key", "business_days_taken").collect():
        values.setdefault(r["campaign_key"], []).append(r["business_days_taken"])
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[key]["completed"] == n
        slack = max(1, int(0.01 * n))
        for col, p in (("p50_days", 0.5), ("p90_days", 0.9)):
            target = p * n
            ranks = [i + 1 for i, v in enumerate(vals) if v == q[key][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack + 1, (key, col)


def test_top_dealers_cover_heavy_hitters(spark):
    changes = RecallTables(spark, data_dir("sf0.01")).repair_order_changes
    total = changes.count()
    top = {r["dealer_id"]: r["approx_changes"] for r in reports.top_dealers(changes, 20).collect()}
    exact = {r["dealer_id"]: r["count"] for r in changes.filter(F.col("dealer_id").isNotNull()).groupBy("dealer_id").count().collect()}
    kth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    heavy = {d for d, n in exact.items() if n > 0.01 * total}
    assert heavy <= set(top) and len(heavy) > 20 and len(top) == len(heavy)
    for d, n in top.items():
        assert abs(n - exact[d]) <= 0.001 * total and (exact[d] >= kth - 0.002 * total or d in heavy)
    few = {r["dealer_id"] for r in reports.top_dealers(changes.filter(F.col("dealer_id").isin(sorted(heavy)[:5])), 3).collect()}
    assert few == set(sorted(heavy)[:5])
