-- Enrolment fact after one load of the extract: latest extract per (campaign, golden vehicle).
WITH golden AS (
    SELECT m.vehicle_key AS vehicle_golden_key, m.vehicle_id, m.make, m.model, m.model_year, m.engine_type,
           m.build_date, m.recall_eligible_flag, o.current_owner_customer_key, o.ownership_start_date,
           o.transfer_reason, o.owner_type
    FROM vehicle_master m JOIN vehicle_ownership o ON m.vehicle_id = o.vehicle_id
    WHERE coalesce(m.is_current, false) AND coalesce(o.is_current_owner, false)
), eb AS (
    SELECT * FROM enrolment_extract WHERE CASE WHEN regexp_full_match(extract_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(extract_date, '%Y-%m-%d')::DATE END > DATE '2024-01-01'
), eres AS (
    SELECT eb.*, c.campaign_key, o.vehicle_golden_key, o.customer_key
    FROM eb
    LEFT JOIN (SELECT campaign_id, max(campaign_key) AS campaign_key FROM recall_campaign GROUP BY campaign_id) c USING (campaign_id)
    LEFT JOIN (SELECT vehicle_id, vehicle_golden_key, max(current_owner_customer_key) AS customer_key
               FROM golden GROUP BY vehicle_id, vehicle_golden_key) o USING (vehicle_id)
), ebest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY campaign_key, vehicle_golden_key
                                     ORDER BY CASE WHEN regexp_full_match(extract_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(extract_date, '%Y-%m-%d')::DATE END DESC NULLS LAST, CASE WHEN regexp_full_match(enrolment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(enrolment_date, '%Y-%m-%d')::DATE END DESC NULLS LAST,
                                              enrolment_status DESC NULLS LAST, customer_key DESC NULLS LAST) AS rn
        FROM eres
        WHERE campaign_key IS NOT NULL AND vehicle_golden_key IS NOT NULL AND CASE WHEN regexp_full_match(enrolment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(enrolment_date, '%Y-%m-%d')::DATE END IS NOT NULL) WHERE rn = 1
), enrol AS (
    SELECT row_number() OVER (ORDER BY campaign_key, vehicle_golden_key) AS campaign_vehicle_key, campaign_key,
           vehicle_golden_key, customer_key, CASE WHEN regexp_full_match(enrolment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(enrolment_date, '%Y-%m-%d')::DATE END AS enrolment_date,
           coalesce(enrolment_status, 'PENDING') AS status, CAST(NULL AS BIGINT) AS appointment_key,
           CAST(NULL AS DOUBLE) AS days_to_repair, CAST(NULL AS DATE) AS repair_completion_date,
           'SSIS_STREAM_B_DATAFORM' AS _source_system
    FROM ebest
)
SELECT * FROM enrol
