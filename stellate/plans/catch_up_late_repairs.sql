-- Repairs after four loads, each of the changes extracted since the last: the newest loadable change, stored by the first run that took it.
WITH feed AS (
    SELECT *,
           CASE WHEN regexp_full_match(last_modified_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(last_modified_date, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS modified_at,
           CASE WHEN regexp_full_match(extract_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(extract_timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS extracted_at
    FROM repair_order_changes
), taken AS (
    SELECT *, CASE WHEN extracted_at <= TIMESTAMP '2025-01-01' THEN 1 WHEN extracted_at <= TIMESTAMP '2025-07-01' THEN 2
                   WHEN extracted_at <= TIMESTAMP '2026-01-01' THEN 3 ELSE 4 END AS run
    FROM feed
), newest AS (
    SELECT r.run, max(t.modified_at) AS seen FROM (SELECT unnest([1, 2, 3, 4]) AS run) r LEFT JOIN taken t ON t.run < r.run GROUP BY r.run
), latest AS (
    SELECT * FROM taken WHERE repair_order_id IS NOT NULL AND modified_at > TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY run, repair_order_id
        ORDER BY modified_at DESC, extracted_at DESC NULLS LAST, campaign_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, dealer_id DESC NULLS LAST,
                 technician_id DESC NULLS LAST, repair_status DESC NULLS LAST, qc_pass_flag DESC NULLS LAST, repair_start_date DESC NULLS LAST,
                 repair_end_date DESC NULLS LAST, parts_cost DESC NULLS LAST, labour_hours DESC NULLS LAST, last_modified_date DESC NULLS LAST,
                 extract_timestamp DESC NULLS LAST) = 1
), loadable AS (
    SELECT l.*, k.repair_order_key, c.campaign_key, v.vehicle_golden_key
    FROM latest l
    JOIN (@repair_key_registry) k USING (repair_order_id)
    JOIN (SELECT campaign_id, max(campaign_key) AS campaign_key FROM recall_campaign GROUP BY campaign_id) c USING (campaign_id)
    JOIN (SELECT vehicle_id, max(vehicle_golden_key) AS vehicle_golden_key FROM (@golden_record) GROUP BY vehicle_id) v USING (vehicle_id)
    WHERE dealer_id IN (SELECT dealer_id FROM (@load_dealer_dim) WHERE is_current)
      AND regexp_replace(repair_order_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '') <> ''
      AND repair_status IN ('OPEN', 'IN_PROGRESS', 'COMPLETED', 'CANCELLED')
      AND regexp_full_match(l.repair_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(l.repair_start_date, '%Y-%m-%d') IS NOT NULL
      AND (repair_end_date IS NULL OR (regexp_full_match(repair_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(repair_end_date, '%Y-%m-%d') IS NOT NULL))
      AND (parts_cost IS NULL OR regexp_full_match(parts_cost, '-?[0-9]+(\.[0-9]+)?'))
      AND (labour_hours IS NULL OR regexp_full_match(labour_hours, '-?[0-9]+(\.[0-9]+)?'))
      AND (qc_pass_flag IS NULL OR qc_pass_flag IN ('Y', 'N'))
)
SELECT repair_order_key, campaign_key, vehicle_golden_key, repair_status, CAST(repair_start_date AS DATE) AS repair_start_date,
       CAST(repair_end_date AS DATE) AS repair_end_date, qc_pass_flag = 'Y' AS qc_pass_flag, CAST(parts_cost AS DECIMAL(38, 9)) AS parts_cost,
       modified_at AS source_modified_at, CAST(run AS BIGINT) AS loaded_in_run, coalesce(modified_at <= seen, false) AS arrived_late
FROM loadable JOIN newest USING (run)
QUALIFY row_number() OVER (PARTITION BY repair_order_key ORDER BY modified_at DESC, run) = 1
