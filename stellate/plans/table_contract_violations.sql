-- Cells of the warehouse tables that hold more text than declared, or nothing where a value is required.
WITH cells AS (
    SELECT 'STG_DEALER_MASTER' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (@stage_dealers)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'DIM_DEALER' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (@load_dealer_dim)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'DIM_VEHICLE_MASTER' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM vehicle_master) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'DIM_VEHICLE_OWNERSHIP' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (@merge_ownership)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'FACT_CAMPAIGN_VEHICLE' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (@load_enrolments)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'FACT_RECALL_REPAIR_ORDERS' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (@load_repair_orders)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), longest(column_name, characters) AS (VALUES
    ('dealer_name', 200),
    ('address_line_1', 200),
    ('email', 200),
    ('city', 100),
    ('make', 100),
    ('model', 100),
    ('transfer_reason', 100),
    ('dealer_id', 50),
    ('dealer_type', 50),
    ('parent_dealer_id', 50),
    ('vehicle_id', 50),
    ('engine_type', 50),
    ('transmission_type', 50),
    ('status', 50),
    ('repair_status', 50),
    ('technician_id', 50),
    ('_source_system', 50),
    ('phone', 30),
    ('region_code', 20),
    ('postal_code', 20),
    ('owner_type', 20),
    ('registration_number', 20),
    ('country_code', 5),
    ('registration_country', 5)
)
SELECT table_name, column_name, 'TOO_LONG' AS rule, count(*) AS bad_rows
FROM cells JOIN longest USING (column_name) WHERE length(value) > characters GROUP BY table_name, column_name
UNION ALL
SELECT table_name, column_name, 'REQUIRED', count(*) FROM cells
WHERE value IS NULL AND column_name IN (
    'stg_id', 'vehicle_key', 'ownership_key', 'campaign_vehicle_key', 'repair_order_key',
    'campaign_key', 'dealer_id', 'dealer_key', 'effective_from', 'enrolment_date', 'load_date', 'ownership_start_date', 'repair_start_date', 'vehicle_golden_key', 'vehicle_id')
GROUP BY table_name, column_name
