"""Reject payloads: hex, UTF-8 text and JSON fields, including broken payloads."""


def test_reprocess_flags_only_rows_passing_current_checks(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from stellate.plans.common import timestamp
    from stellate.plans.reprocess import reprocess_rejects

    at = dt.datetime(2026, 1, 1)
    # made-up quarantined rows for the test: an empty name (only a warning now),
    # a blank id (still rejected), a payload missing LOAD_DATE, one already reprocessed
    rows = [
        (1, "STG_DEALER_MASTER", b'{"DEALER_ID": "D1", "DEALER_NAME": "", "REGION_CODE": null, "LOAD_DATE": "2025-03-01"}', False, None),
        (2, "STG_DEALER_MASTER", b'{"DEALER_ID": "  ", "DEALER_NAME": "x", "LOAD_DATE": "2025-03-01"}', False, None),
        (3, "STG_DEALER_MASTER", b'{"DEALER_ID": "D3"}', None, None),
        (4, "STG_DEALER_MASTER", b'{"DEALER_ID": "D4", "LOAD_DATE": "2025-03-01"}', True, at),
        (5, "FACT_CAMPAIGN_VEHICLE", b'{"VEHICLE_ID": "V1", "CAMPAIGN_ID": "C1", "ENROLMENT_DATE": "2025-01-01", "EXTRACT_DATE": "2025-01-02"}', False, None),
        (6, "FACT_CAMPAIGN_VEHICLE", b'{"VEHICLE_ID": "V1", "CAMPAIGN_ID": "C9", "ENROLMENT_DATE": "2025-01-01", "EXTRACT_DATE": "2025-01-02"}', False, None),
    ]
    log = spark.createDataFrame(rows, "reject_id long, source_table string, raw_row_data binary, reprocessed_flag boolean, reprocessed_at timestamp")
    campaigns = spark.createDataFrame([("C1",)], "campaign_id string")
    golden = spark.createDataFrame([("V1",)], "vehicle_id string")
    out = {r["reject_id"]: r for r in reprocess_rejects(log, campaigns, golden, timestamp("2026-06-30 00:00:00")).collect()}
    assert {k for k, r in out.items() if r["reprocessed_flag"]} == {1, 4, 5}
    assert out[1]["reprocessed_at"] == dt.datetime(2026, 6, 30) and out[4]["reprocessed_at"] == at
    assert out[3]["reprocessed_flag"] is None
    again = reprocess_rejects(reprocess_rejects(log, campaigns, golden, F.current_timestamp()), campaigns, golden, F.current_timestamp())
    assert {r["reject_id"] for r in again.collect() if r["reprocessed_flag"]} == {1, 4, 5}


def test_conform_types_defaults_and_violations(spark):
    from stellate.operators.contracts import Column, conform

    df = spark.createDataFrame([("1", "abcdef", None), ("x", "ab", "v")], "k string, name string, extra string")
    contract = [Column("k", "bigint", not_null=True), Column("name", "string", max_length=3), Column("status", "string", default="PENDING")]
    shaped, bad = conform(df, contract)
    assert shaped.columns == ["k", "name", "status"]
    assert sorted((tuple(r) for r in shaped.collect()), key=repr) == sorted([(1, "abcdef", "PENDING"), (None, "ab", "PENDING")], key=repr)
    got = sorted(((r["k"], tuple(r["violations"])) for r in bad.collect()), key=repr)
    assert got == sorted([(1, ("name longer than 3",)), (None, ("k is null",))], key=repr)
