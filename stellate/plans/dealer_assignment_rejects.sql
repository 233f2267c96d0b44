-- Repair orders with an unknown, unauthorised or out-of-region dealer; first failing rule wins.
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
), latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY repair_order_id
                                     ORDER BY modified_at DESC NULLS LAST, extracted_at DESC NULLS LAST, campaign_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, dealer_id DESC NULLS LAST, technician_id DESC NULLS LAST, repair_status DESC NULLS LAST, qc_pass_flag DESC NULLS LAST, repair_start_date DESC NULLS LAST, repair_end_date DESC NULLS LAST, parts_cost DESC NULLS LAST, labour_hours DESC NULLS LAST, last_modified_date DESC NULLS LAST, extract_timestamp DESC NULLS LAST) AS rn
        FROM feed WHERE repair_order_id IS NOT NULL) WHERE rn = 1
)
, cur AS (SELECT dealer_id, arg_max(region_code, dealer_key) AS region FROM dim WHERE is_current GROUP BY dealer_id)
, o AS (
    SELECT l.*, cur.dealer_id IS NOT NULL AS known, cur.region,
           EXISTS (SELECT 1 FROM dealer_authorisation a WHERE a.campaign_id = l.campaign_id AND a.dealer_id = l.dealer_id) AS authorised,
           EXISTS (SELECT 1 FROM dealer_authorisation a WHERE a.campaign_id = l.campaign_id AND a.dealer_id = l.dealer_id
                   AND a.region_code = cur.region) AS in_region
    FROM latest l LEFT JOIN cur ON cur.dealer_id = l.dealer_id
    WHERE l.modified_at > TIMESTAMP '2024-01-01 00:00:00'
), f AS (
    SELECT *, CASE WHEN NOT known THEN 'INVALID_DEALER' WHEN NOT authorised THEN 'DEALER_NOT_ENROLLED'
                   WHEN NOT in_region THEN 'REGION_MISMATCH' END AS code
    FROM o
)
SELECT epoch_us(TIMESTAMP '2026-06-30 00:00:00') + row_number() OVER (ORDER BY f.repair_order_id) AS reject_id, f.repair_order_id,
       c.campaign_key, v.vehicle_golden_key, f.dealer_id, f.code AS reject_code,
       CASE f.code WHEN 'INVALID_DEALER' THEN 'no current dealer ' || coalesce(f.dealer_id, '<null>')
                   WHEN 'DEALER_NOT_ENROLLED' THEN 'dealer not authorised for campaign ' || coalesce(f.campaign_id, '<null>')
                   ELSE 'authorised regions exclude dealer region ' || coalesce(f.region, '<null>') END AS reject_description,
       TIMESTAMP '2026-06-30 00:00:00' AS rejected_at, 'load_repair_orders' AS _source_pipeline
FROM f
LEFT JOIN (SELECT campaign_id, max(campaign_key) AS campaign_key FROM recall_campaign GROUP BY campaign_id) c ON c.campaign_id = f.campaign_id
LEFT JOIN (SELECT vehicle_id, max(vehicle_golden_key) AS vehicle_golden_key FROM golden GROUP BY vehicle_id) v ON v.vehicle_id = f.vehicle_id
WHERE f.code IS NOT NULL
