-- New PENDING enrolments: active campaigns crossed with recall-eligible golden vehicles.
WITH golden AS (
    SELECT m.vehicle_key AS vehicle_golden_key, m.vehicle_id, m.make, m.model, m.model_year, m.engine_type,
           m.build_date, m.recall_eligible_flag, o.current_owner_customer_key, o.ownership_start_date,
           o.transfer_reason, o.owner_type
    FROM vehicle_master m JOIN vehicle_ownership o ON m.vehicle_id = o.vehicle_id
    WHERE coalesce(m.is_current, false) AND coalesce(o.is_current_owner, false)
)
, pairs AS (
    SELECT DISTINCT c.campaign_key, g.vehicle_golden_key
    FROM recall_campaign c CROSS JOIN golden g
    WHERE c.campaign_status = 'ACTIVE' AND g.recall_eligible_flag
)
SELECT row_number() OVER (ORDER BY campaign_key, vehicle_golden_key) AS campaign_vehicle_key, campaign_key, vehicle_golden_key,
       CAST(NULL AS BIGINT) AS customer_key, DATE '2026-06-30' AS enrolment_date, 'PENDING' AS status,
       CAST(NULL AS BIGINT) AS appointment_key, CAST(NULL AS DOUBLE) AS days_to_repair,
       CAST(NULL AS DATE) AS repair_completion_date, 'DATAFORM' AS _source_system
FROM pairs
