-- Open enrolments whose vehicle's current owner (after the ownership merge) started after enrolment.
WITH b0 AS (
    SELECT DISTINCT * FROM ownership_extract
    WHERE vehicle_id IS NOT NULL AND ownership_start_date > DATE '2018-01-01'
), b AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY vehicle_id, ownership_start_date
            ORDER BY (ownership_end_date IS NULL) DESC, ownership_end_date DESC NULLS LAST,
                     customer_key DESC NULLS LAST, owner_type DESC NULLS LAST, transfer_reason DESC NULLS LAST,
                     registration_number DESC NULLS LAST, registration_country DESC NULLS LAST) AS rn
        FROM b0) WHERE rn = 1
), s AS (SELECT * FROM vehicle_ownership),
mk AS (SELECT coalesce(max(ownership_key), 0) AS mk FROM s),
t AS (
    SELECT s.ownership_key, s.vehicle_id, s.current_owner_customer_key, s.owner_type, s.transfer_reason,
           s.ownership_start_date, s.ownership_end_date, s.registration_number, s.registration_country, s._source_system
    FROM s WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.vehicle_id = s.vehicle_id AND b.ownership_start_date = s.ownership_start_date)
    UNION ALL
    SELECT s.ownership_key, b.vehicle_id, b.customer_key, b.owner_type, b.transfer_reason, b.ownership_start_date,
           b.ownership_end_date, b.registration_number, b.registration_country, 'SQL_SERVER_DW'
    FROM b JOIN s ON b.vehicle_id = s.vehicle_id AND b.ownership_start_date = s.ownership_start_date
    UNION ALL
    SELECT mk.mk + row_number() OVER (ORDER BY b.vehicle_id, b.ownership_start_date), b.vehicle_id, b.customer_key,
           b.owner_type, b.transfer_reason, b.ownership_start_date, b.ownership_end_date, b.registration_number,
           b.registration_country, 'SQL_SERVER_DW'
    FROM b CROSS JOIN mk
    WHERE NOT EXISTS (SELECT 1 FROM s WHERE b.vehicle_id = s.vehicle_id AND b.ownership_start_date = s.ownership_start_date)
), c AS (
    SELECT *, coalesce(ownership_end_date,
                       lead(ownership_start_date) OVER (PARTITION BY vehicle_id ORDER BY ownership_start_date)) AS end2
    FROM t
)
, merged AS (
SELECT ownership_key, vehicle_id, current_owner_customer_key, owner_type, transfer_reason, ownership_start_date,
       end2 AS ownership_end_date, end2 IS NULL AS is_current_owner, registration_number, registration_country,
       _source_system
FROM c
), golden AS (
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
, golden2 AS (
    SELECT DISTINCT m.vehicle_key AS vehicle_golden_key, m.vehicle_id
    FROM vehicle_master m JOIN merged o ON m.vehicle_id = o.vehicle_id
    WHERE coalesce(m.is_current, false) AND o.is_current_owner
), owner_now AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT vehicle_id, ownership_start_date, current_owner_customer_key,
               row_number() OVER (PARTITION BY vehicle_id ORDER BY ownership_start_date DESC,
                                  current_owner_customer_key DESC NULLS LAST) AS rn
        FROM merged WHERE is_current_owner) WHERE rn = 1
)
SELECT e.campaign_key, e.vehicle_golden_key, g.vehicle_id, e.enrolment_date,
       n.current_owner_customer_key AS new_owner_customer_key, n.ownership_start_date AS owner_start_date
FROM enrol e
JOIN golden2 g ON g.vehicle_golden_key = e.vehicle_golden_key
JOIN owner_now n ON n.vehicle_id = g.vehicle_id
WHERE e.status NOT IN ('COMPLETED', 'EXCLUDED') AND n.ownership_start_date > e.enrolment_date
