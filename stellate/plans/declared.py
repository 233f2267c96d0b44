"""Declared columns of the warehouse tables: types, required columns and the longest text that each may hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..operators.contracts import Column, breaches, offending_rows, require_columns
from . import dealers, enrolment, repairs, vehicles

#: Longest text in Unicode characters, spaces included, of columns so named in any table.
LONGEST = {
    "dealer_name": 200, "address_line_1": 200, "email": 200,
    "city": 100, "make": 100, "model": 100, "transfer_reason": 100,
    "dealer_id": 50, "dealer_type": 50, "parent_dealer_id": 50, "vehicle_id": 50, "engine_type": 50, "transmission_type": 50,
    "status": 50, "repair_status": 50, "technician_id": 50, "_source_system": 50,
    "phone": 30,
    "region_code": 20, "postal_code": 20, "owner_type": 20, "registration_number": 20,
    "country_code": 5, "registration_country": 5,
}
#: Columns that must be filled in any table, beside each table's first.
REQUIRED = {
    "dealer_id", "vehicle_id", "campaign_key", "dealer_key", "vehicle_golden_key", "load_date", "effective_from",
    "ownership_start_date", "enrolment_date", "repair_start_date",
}


def declare(schema: T.StructType) -> list[Column]:
    """The contract of a table with these columns."""
    return [
        Column(f.name, f.dataType.simpleString(), not_null=i == 0 or f.name in REQUIRED, max_length=LONGEST.get(f.name))
        for i, f in enumerate(schema.fields)
    ]


TABLES = {
    "STG_DEALER_MASTER": declare(dealers.STAGING_SCHEMA),
    "DIM_DEALER": declare(dealers.DIM_SCHEMA),
    "DIM_VEHICLE_MASTER": declare(vehicles.MASTER_SCHEMA),
    "DIM_VEHICLE_OWNERSHIP": declare(vehicles.OWNERSHIP_SCHEMA),
    "FACT_CAMPAIGN_VEHICLE": declare(enrolment.FACT_SCHEMA),
    "FACT_RECALL_REPAIR_ORDERS": declare(repairs.FACT_SCHEMA),
}


def table_contract_violations(tables: dict[str, DataFrame], side_table: str | None = None) -> DataFrame:
    """Rows per table, column and rule that break the table's declaration; empty when all tables conform.

    Fails if a declared column is missing or has another type. Each table is read once
    for all of its columns. The offending rows are appended to ``side_table``, if given,
    as JSON with what is wrong with them.
    """
    found = None
    for name, df in tables.items():
        require_columns(df, TABLES[name], name)
        rows = breaches(df, TABLES[name], name)
        found = rows if found is None else found.unionByName(rows)
        if side_table is not None:
            offending_rows(df, TABLES[name], name).write.mode("append").partitionBy("table_name").parquet(side_table)
    return found
