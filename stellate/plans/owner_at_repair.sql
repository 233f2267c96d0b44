-- The ownership interval holding each repair's start date: latest start, then greatest key.
WITH feed AS (
    SELECT *, CASE WHEN regexp_full_match(last_modified_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(last_modified_date, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS modified_at, CASE WHEN regexp_full_match(extract_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(extract_timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS extracted_at
    FROM repair_order_changes
), latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY repair_order_id
                                     ORDER BY modified_at DESC NULLS LAST, extracted_at DESC NULLS LAST, campaign_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, dealer_id DESC NULLS LAST, technician_id DESC NULLS LAST, repair_status DESC NULLS LAST, qc_pass_flag DESC NULLS LAST, repair_start_date DESC NULLS LAST, repair_end_date DESC NULLS LAST, parts_cost DESC NULLS LAST, labour_hours DESC NULLS LAST, last_modified_date DESC NULLS LAST, extract_timestamp DESC NULLS LAST) AS rn
        FROM feed WHERE repair_order_id IS NOT NULL) WHERE rn = 1
)
, r AS (
    SELECT repair_order_id, vehicle_id, CASE WHEN regexp_full_match(repair_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(repair_start_date, '%Y-%m-%d')::DATE END AS d FROM latest WHERE CASE WHEN regexp_full_match(repair_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(repair_start_date, '%Y-%m-%d')::DATE END IS NOT NULL
)
SELECT repair_order_id, vehicle_id, repair_start_date, ownership_key, owner_customer_key, owner_type FROM (
    SELECT r.repair_order_id, r.vehicle_id, r.d AS repair_start_date, o.ownership_key,
           o.current_owner_customer_key AS owner_customer_key, o.owner_type,
           row_number() OVER (PARTITION BY r.repair_order_id
                              ORDER BY o.ownership_start_date DESC NULLS LAST, o.ownership_key DESC NULLS LAST) AS rn
    FROM r LEFT JOIN vehicle_ownership o
      ON o.vehicle_id = r.vehicle_id AND o.ownership_start_date <= r.d
     AND (o.ownership_end_date IS NULL OR r.d < o.ownership_end_date)
) WHERE rn = 1
