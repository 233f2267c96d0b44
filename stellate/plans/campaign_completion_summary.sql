-- Enrolled, excluded and completed vehicles and completion rate per campaign.
WITH golden AS (
    SELECT m.vehicle_key AS vehicle_golden_key, m.vehicle_id, m.make, m.model, m.model_year, m.engine_type,
           m.build_date, m.recall_eligible_flag, o.current_owner_customer_key, o.ownership_start_date,
           o.transfer_reason, o.owner_type
    FROM vehicle_master m JOIN vehicle_ownership o ON m.vehicle_id = o.vehicle_id
    WHERE coalesce(m.is_current, false) AND coalesce(o.is_current_owner, false)
), landed AS (
    SELECT *,
           regexp_replace(dealer_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed_id,
           try_strptime(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '[0-9]{8}'), '%Y%m%d')::DATE AS file_date,
           CASE WHEN regexp_full_match(load_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(load_date, '%Y-%m-%d')::DATE END AS load_day
    FROM dealer_landing
), checked AS (
    SELECT *,
           list_filter([
               CASE WHEN dealer_id IS NULL THEN 'DEALER_ID is null' END,
               CASE WHEN dealer_id IS NOT NULL AND trimmed_id = '' THEN 'DEALER_ID is blank' END,
               CASE WHEN load_day IS NULL THEN 'LOAD_DATE is invalid' END,
               CASE WHEN dealer_name = '' THEN 'DEALER_NAME is empty' END,
               CASE WHEN region_code IS NULL THEN 'REGION_CODE missing' END], lambda x: x IS NOT NULL) AS errors,
           dealer_id IS NULL OR trimmed_id = '' OR load_day IS NULL AS rejected
    FROM landed
), accepted AS (
    SELECT * FROM checked WHERE file_date > DATE '2020-01-01' AND NOT rejected
), picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY trimmed_id, load_day
            ORDER BY file_date DESC, source_file DESC, dealer_name DESC NULLS LAST, dealer_type DESC NULLS LAST,
                     region_code DESC NULLS LAST, country_code DESC NULLS LAST, parent_dealer_id DESC NULLS LAST,
                     address_line_1 DESC NULLS LAST, city DESC NULLS LAST, postal_code DESC NULLS LAST,
                     phone DESC NULLS LAST, email DESC NULLS LAST) AS rn
        FROM accepted) WHERE rn = 1
), staged AS (
    SELECT row_number() OVER (ORDER BY load_day, trimmed_id) AS stg_id, CAST(1 AS BIGINT) AS batch_id,
           trimmed_id AS dealer_id, dealer_name, dealer_type, region_code, country_code, parent_dealer_id,
           address_line_1, city, postal_code, phone, email, load_day AS load_date, true AS is_valid,
           CAST(to_json(errors) AS VARCHAR) AS validation_errors, source_file AS _source_file
    FROM picked
), dim0 AS (
    SELECT row_number() OVER (ORDER BY dealer_id, load_date) AS dealer_key, dealer_id, dealer_name, dealer_type,
           region_code, country_code, parent_dealer_id, parent_dealer_id IS NULL AS is_root,
           load_date AS effective_from,
           lead(load_date) OVER (PARTITION BY dealer_id ORDER BY load_date) AS effective_to,
           'ORACLE_DW' AS _source_system
    FROM staged WHERE load_date > DATE '2020-01-01'
), dim AS (
    SELECT dealer_key, dealer_id, dealer_name, dealer_type, region_code, country_code, parent_dealer_id, is_root,
           effective_from, effective_to, effective_to IS NULL AS is_current, _source_system
    FROM dim0
), feed AS (
    SELECT *, CASE WHEN regexp_full_match(last_modified_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(last_modified_date, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS modified_at, CASE WHEN regexp_full_match(extract_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(extract_timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS extracted_at
    FROM repair_order_changes
), reg AS (
    SELECT 100000 + row_number() OVER (ORDER BY start_min ASC NULLS FIRST, repair_order_id) AS repair_order_key,
           repair_order_id, start_min AS repair_start_date
    FROM (SELECT repair_order_id, min(CASE WHEN regexp_full_match(repair_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(repair_start_date, '%Y-%m-%d')::DATE END) AS start_min
          FROM repair_order_changes WHERE repair_order_id IS NOT NULL GROUP BY repair_order_id)
), fact_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY repair_order_id
                                     ORDER BY modified_at DESC NULLS LAST, extracted_at DESC NULLS LAST, campaign_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, dealer_id DESC NULLS LAST, technician_id DESC NULLS LAST, repair_status DESC NULLS LAST, qc_pass_flag DESC NULLS LAST, repair_start_date DESC NULLS LAST, repair_end_date DESC NULLS LAST, parts_cost DESC NULLS LAST, labour_hours DESC NULLS LAST, last_modified_date DESC NULLS LAST, extract_timestamp DESC NULLS LAST) AS rn
        FROM feed WHERE repair_order_id IS NOT NULL AND modified_at > TIMESTAMP '2024-01-01 00:00:00') WHERE rn = 1
), fact_res AS (
    SELECT r.*, g.repair_order_key, c.campaign_key, d.dealer_key, v.vehicle_golden_key
    FROM fact_rows r
    LEFT JOIN reg g USING (repair_order_id)
    LEFT JOIN (SELECT campaign_id, max(campaign_key) AS campaign_key FROM recall_campaign GROUP BY campaign_id) c USING (campaign_id)
    LEFT JOIN (SELECT dealer_id, max(dealer_key) AS dealer_key FROM dim WHERE is_current GROUP BY dealer_id) d USING (dealer_id)
    LEFT JOIN (SELECT vehicle_id, max(vehicle_golden_key) AS vehicle_golden_key FROM golden GROUP BY vehicle_id) v USING (vehicle_id)
), fact AS (
    SELECT repair_order_key, campaign_key, dealer_key, vehicle_golden_key,
           CASE WHEN regexp_full_match(repair_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(repair_start_date, '%Y-%m-%d')::DATE END AS repair_start_date, CASE WHEN regexp_full_match(repair_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(repair_end_date, '%Y-%m-%d')::DATE END AS repair_end_date,
           repair_status, CASE WHEN qc_pass_flag IS NULL THEN NULL ELSE qc_pass_flag = 'Y' END AS qc_pass_flag,
           technician_id, CAST(parts_cost AS DECIMAL(38, 9)) AS parts_cost, CAST(labour_hours AS DOUBLE) AS labour_hours,
           CAST(date_diff('day', CASE WHEN regexp_full_match(repair_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(repair_start_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(repair_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(repair_end_date, '%Y-%m-%d')::DATE END) AS BIGINT) AS business_days_taken,
           'SERVICE_SCHED_OLTP' AS _source_system, modified_at AS source_modified_at
    FROM fact_res
    WHERE repair_order_key IS NOT NULL AND campaign_key IS NOT NULL AND dealer_key IS NOT NULL AND vehicle_golden_key IS NOT NULL
      AND regexp_replace(repair_order_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
      AND coalesce(repair_status IN ('OPEN', 'IN_PROGRESS', 'COMPLETED', 'CANCELLED'), false)
      AND CASE WHEN regexp_full_match(repair_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(repair_start_date, '%Y-%m-%d')::DATE END IS NOT NULL
      AND (repair_end_date IS NULL OR CASE WHEN regexp_full_match(repair_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(repair_end_date, '%Y-%m-%d')::DATE END IS NOT NULL)
      AND (parts_cost IS NULL OR regexp_full_match(parts_cost, '-?[0-9]+(\.[0-9]+)?'))
      AND (labour_hours IS NULL OR regexp_full_match(labour_hours, '-?[0-9]+(\.[0-9]+)?'))
      AND (qc_pass_flag IS NULL OR qc_pass_flag IN ('Y', 'N'))
      AND modified_at IS NOT NULL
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
), win AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY campaign_key, vehicle_golden_key
                                     ORDER BY repair_end_date DESC NULLS LAST, repair_order_key DESC) AS rn
        FROM fact WHERE repair_status = 'COMPLETED' AND qc_pass_flag) WHERE rn = 1
), synced AS (
    SELECT e.campaign_vehicle_key, e.campaign_key, e.vehicle_golden_key, e.customer_key, e.enrolment_date,
           CASE WHEN w.repair_order_key IS NOT NULL THEN 'COMPLETED' ELSE e.status END AS status,
           CASE WHEN w.repair_order_key IS NOT NULL THEN w.repair_order_key ELSE e.appointment_key END AS appointment_key,
           CASE WHEN w.repair_order_key IS NOT NULL THEN CAST(date_diff('day', w.repair_start_date, w.repair_end_date) AS DOUBLE)
                ELSE e.days_to_repair END AS days_to_repair,
           CASE WHEN w.repair_order_key IS NOT NULL THEN w.repair_end_date ELSE e.repair_completion_date END AS repair_completion_date
    FROM enrol e LEFT JOIN win w USING (campaign_key, vehicle_golden_key)
)
SELECT s.campaign_key, c.campaign_code, c.campaign_status, count(*) AS enrolled,
       count(*) FILTER (WHERE s.status = 'EXCLUDED') AS excluded,
       count(*) FILTER (WHERE s.status = 'COMPLETED') AS completed,
       CASE WHEN count(*) - count(*) FILTER (WHERE s.status = 'EXCLUDED') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE s.status = 'COMPLETED') / (count(*) - count(*) FILTER (WHERE s.status = 'EXCLUDED'))::DOUBLE
       END AS completion_rate
FROM synced s
LEFT JOIN (SELECT campaign_key, max(campaign_code) AS campaign_code, max(campaign_status) AS campaign_status
           FROM recall_campaign GROUP BY campaign_key) c USING (campaign_key)
GROUP BY s.campaign_key, c.campaign_code, c.campaign_status
