-- Enrolments after two runs, followed by vehicle id: each run resolves vehicles with its own keys, and stored rows take the newer ones.
WITH first_keys AS (
    SELECT vehicle_id, vehicle_key AS first_key FROM (@vehicle_master_as_of)
    WHERE vehicle_id IN (SELECT vehicle_id FROM vehicle_ownership WHERE is_current_owner)
), second_keys AS (
    SELECT vehicle_id, max(vehicle_key) AS second_key FROM vehicle_master
    WHERE is_current AND vehicle_id IN (SELECT vehicle_id FROM vehicle_ownership WHERE is_current_owner) GROUP BY vehicle_id
), campaign AS (
    SELECT campaign_id, max(campaign_key) AS campaign_key FROM recall_campaign GROUP BY campaign_id
), extract_rows AS (
    SELECT campaign_key, vehicle_id, enrolment_status,
           CASE WHEN regexp_full_match(enrolment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(enrolment_date, '%Y-%m-%d')::DATE END AS enrolled_on,
           CASE WHEN regexp_full_match(extract_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(extract_date, '%Y-%m-%d')::DATE END AS extracted_on
    FROM enrolment_extract JOIN campaign USING (campaign_id)
), enrolled AS (
    SELECT *, CASE WHEN extracted_on <= DATE '2025-01-01' THEN 1 ELSE 2 END AS run FROM extract_rows
    WHERE extracted_on > DATE '2024-01-01' AND enrolled_on IS NOT NULL
      AND CASE WHEN extracted_on <= DATE '2025-01-01' THEN vehicle_id IN (SELECT vehicle_id FROM first_keys)
               ELSE vehicle_id IN (SELECT vehicle_id FROM second_keys) END
    QUALIFY row_number() OVER (PARTITION BY campaign_key, vehicle_id, run ORDER BY extracted_on DESC, enrolled_on DESC, enrolment_status DESC NULLS LAST) = 1
), feed AS (
    SELECT *, CASE WHEN modified_at <= TIMESTAMP '2025-01-01' THEN 1 ELSE 2 END AS run FROM (
        SELECT *,
               CASE WHEN regexp_full_match(last_modified_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(last_modified_date, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS modified_at,
               CASE WHEN regexp_full_match(extract_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(extract_timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS extracted_at
        FROM repair_order_changes)
), latest AS (
    SELECT * FROM feed WHERE repair_order_id IS NOT NULL AND modified_at > TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY run, repair_order_id
        ORDER BY modified_at DESC, extracted_at DESC NULLS LAST, campaign_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, dealer_id DESC NULLS LAST,
                 technician_id DESC NULLS LAST, repair_status DESC NULLS LAST, qc_pass_flag DESC NULLS LAST, repair_start_date DESC NULLS LAST,
                 repair_end_date DESC NULLS LAST, parts_cost DESC NULLS LAST, labour_hours DESC NULLS LAST, last_modified_date DESC NULLS LAST,
                 extract_timestamp DESC NULLS LAST) = 1
), loadable AS (
    SELECT run, repair_order_key, campaign_key, vehicle_id, repair_status, qc_pass_flag, CAST(l.repair_start_date AS DATE) AS started,
           CAST(repair_end_date AS DATE) AS ended
    FROM latest l JOIN campaign USING (campaign_id) JOIN (@repair_key_registry) k USING (repair_order_id)
    WHERE CASE run WHEN 1 THEN vehicle_id IN (SELECT vehicle_id FROM first_keys) ELSE vehicle_id IN (SELECT vehicle_id FROM second_keys) END
      AND dealer_id IN (SELECT dealer_id FROM (@load_dealer_dim) WHERE is_current)
      AND regexp_replace(repair_order_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '') <> ''
      AND repair_status IN ('OPEN', 'IN_PROGRESS', 'COMPLETED', 'CANCELLED')
      AND regexp_full_match(l.repair_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(l.repair_start_date, '%Y-%m-%d') IS NOT NULL
      AND (repair_end_date IS NULL OR (regexp_full_match(repair_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(repair_end_date, '%Y-%m-%d') IS NOT NULL))
      AND (parts_cost IS NULL OR regexp_full_match(parts_cost, '-?[0-9]+(\.[0-9]+)?'))
      AND (labour_hours IS NULL OR regexp_full_match(labour_hours, '-?[0-9]+(\.[0-9]+)?'))
      AND (qc_pass_flag IS NULL OR qc_pass_flag IN ('Y', 'N'))
), stored AS (
    SELECT 1 AS after_run, * FROM loadable WHERE run = 1
    UNION ALL
    SELECT 2, * FROM loadable QUALIFY row_number() OVER (PARTITION BY repair_order_key ORDER BY run DESC) = 1
), remedy AS (
    SELECT * FROM stored WHERE repair_status = 'COMPLETED' AND qc_pass_flag = 'Y'
    QUALIFY row_number() OVER (PARTITION BY after_run, campaign_key, vehicle_id ORDER BY ended DESC NULLS LAST, repair_order_key DESC) = 1
), final AS (
    SELECT campaign_key, vehicle_id, arg_max(enrolled_on, run) AS enrolment_date, min(run) AS first_run,
           arg_max(coalesce(enrolment_status, 'PENDING'), run) AS status
    FROM enrolled GROUP BY campaign_key, vehicle_id
)
SELECT f.campaign_key, f.vehicle_id, coalesce(second_key, first_key) AS vehicle_golden_key,
       CASE WHEN first_run = 1 THEN first_key END AS previous_golden_key, enrolment_date,
       CASE WHEN r.repair_order_key IS NOT NULL THEN 'COMPLETED' ELSE status END AS status, r.repair_order_key AS appointment_key,
       CAST(date_diff('day', r.started, r.ended) AS DOUBLE) AS days_to_repair, r.ended AS repair_completion_date
FROM final f
LEFT JOIN first_keys USING (vehicle_id) LEFT JOIN second_keys USING (vehicle_id)
-- A remedy found after the second run counts first; one written back after the first run is never taken back.
LEFT JOIN remedy r ON r.campaign_key = f.campaign_key AND r.vehicle_id = f.vehicle_id AND (r.after_run = 2 OR f.first_run = 1)
QUALIFY row_number() OVER (PARTITION BY f.campaign_key, f.vehicle_id ORDER BY r.after_run DESC NULLS LAST) = 1
