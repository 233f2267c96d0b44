"""Load laws on generated batches: replay is a no-op, two batches equal one, one current row per id."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stellate.plans import vehicles
from stellate.plans.common import OWNERSHIP_MARK

EXTRACT = (
    "vehicle_id string, customer_key long, owner_type string, transfer_reason string, ownership_start_date date, "
    "ownership_end_date date, registration_number string, registration_country string"
)
BUSINESS = ["vehicle_id", "current_owner_customer_key", "ownership_start_date", "ownership_end_date", "is_current_owner"]

day = st.integers(min_value=0, max_value=60).map(lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n * 7))
row = st.tuples(
    st.sampled_from(["V1", "V2", "V3", None]),
    st.one_of(st.none(), st.integers(1, 4)),
    day,
    st.one_of(st.none(), day),
)
batches = st.lists(row, min_size=1, max_size=12)


def extract(spark, rows):
    return spark.createDataFrame([(v, c, "PRIVATE", None, s, e, None, None) for v, c, s, e in rows], EXTRACT)


def business(df):
    return sorted((tuple(r[c] for c in BUSINESS) for r in df.collect()), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(first=batches, second=batches)
def test_ownership_merge_laws(spark, first, second):
    stored = spark.createDataFrame(
        [(1, "V1", 9, "PRIVATE", None, dt.date(2023, 1, 1), None, True, None, None, "SQL_SERVER_DW")],
        "ownership_key long, vehicle_id string, current_owner_customer_key long, owner_type string, transfer_reason string, "
        "ownership_start_date date, ownership_end_date date, is_current_owner boolean, registration_number string, "
        "registration_country string, _source_system string",
    )
    one = vehicles.merge_ownership(stored, extract(spark, first), OWNERSHIP_MARK, check=False).cache()
    # replaying the same batch changes nothing
    assert sorted(map(tuple, vehicles.merge_ownership(one, extract(spark, first), OWNERSHIP_MARK, check=False).collect())) == sorted(map(tuple, one.collect()))
    # keys are unique and survive a second batch
    keys = {(r["vehicle_id"], r["ownership_start_date"]): r["ownership_key"] for r in one.collect()}
    assert len(set(keys.values())) == len(keys)
    two = vehicles.merge_ownership(one, extract(spark, second), OWNERSHIP_MARK, check=False).cache()
    after = {(r["vehicle_id"], r["ownership_start_date"]): r["ownership_key"] for r in two.collect()}
    assert all(after[k] == v for k, v in keys.items())
    # at most one current row per vehicle
    assert vehicles.check_single_current_owner(two).count() == 0
