-- Newest change of each repair order: greatest modified, then extracted time, then the other columns.
WITH feed AS (
    SELECT *, CASE WHEN regexp_full_match(last_modified_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(last_modified_date, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS modified_at, CASE WHEN regexp_full_match(extract_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(extract_timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS extracted_at
    FROM repair_order_changes
), latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY repair_order_id
                                     ORDER BY modified_at DESC NULLS LAST, extracted_at DESC NULLS LAST, campaign_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, dealer_id DESC NULLS LAST, technician_id DESC NULLS LAST, repair_status DESC NULLS LAST, qc_pass_flag DESC NULLS LAST, repair_start_date DESC NULLS LAST, repair_end_date DESC NULLS LAST, parts_cost DESC NULLS LAST, labour_hours DESC NULLS LAST, last_modified_date DESC NULLS LAST, extract_timestamp DESC NULLS LAST) AS rn
        FROM feed WHERE repair_order_id IS NOT NULL) WHERE rn = 1
)
SELECT repair_order_id, campaign_id, vehicle_id, dealer_id, technician_id, repair_status, qc_pass_flag,
       repair_start_date, repair_end_date, parts_cost, labour_hours, last_modified_date, extract_timestamp,
       modified_at, extracted_at
FROM latest
