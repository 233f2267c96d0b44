-- Calendar and working days of each repair, counted day by day, with and without GB holidays.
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
    SELECT repair_order_id, CASE WHEN regexp_full_match(repair_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(repair_start_date, '%Y-%m-%d')::DATE END AS s, CASE WHEN regexp_full_match(repair_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(repair_end_date, '%Y-%m-%d')::DATE END AS e FROM latest
), hol AS (
    SELECT DISTINCT holiday_date FROM holiday_calendar WHERE country_code = 'GB'
), days AS (
    SELECT r.repair_order_id, CAST(g.d AS DATE) AS d, CASE WHEN r.e >= r.s THEN 1 ELSE -1 END AS sign
    FROM r, generate_series(least(r.s, r.e), greatest(r.s, r.e) - INTERVAL 1 DAY, INTERVAL 1 DAY) AS g(d)
    WHERE r.s IS NOT NULL AND r.e IS NOT NULL AND r.s <> r.e
)
SELECT r.repair_order_id, r.s AS repair_start_date, r.e AS repair_end_date,
       CAST(date_diff('day', r.s, r.e) AS INTEGER) AS calendar_days,
       CAST(coalesce((SELECT sum(sign) FROM days WHERE days.repair_order_id = r.repair_order_id AND isodow(d) < 6), 0) AS INTEGER) AS business_days,
       CAST(coalesce((SELECT sum(sign) FROM days WHERE days.repair_order_id = r.repair_order_id AND isodow(d) < 6
                      AND d NOT IN (SELECT holiday_date FROM hol)), 0) AS INTEGER) AS business_days_net
FROM r WHERE r.s IS NOT NULL AND r.e IS NOT NULL
