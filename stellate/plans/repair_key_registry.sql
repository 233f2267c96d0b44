-- Repair-order keys from 100001 by (earliest parsable start date, NULL first; id).
WITH reg AS (
    SELECT 100000 + row_number() OVER (ORDER BY start_min ASC NULLS FIRST, repair_order_id) AS repair_order_key,
           repair_order_id, start_min AS repair_start_date
    FROM (SELECT repair_order_id, min(CASE WHEN regexp_full_match(repair_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(repair_start_date, '%Y-%m-%d')::DATE END) AS start_min
          FROM repair_order_changes WHERE repair_order_id IS NOT NULL GROUP BY repair_order_id)
)
SELECT repair_order_key, repair_order_id, repair_start_date, TIMESTAMP '2026-06-30 00:00:00' AS generated_at FROM reg
