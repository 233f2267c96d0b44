-- Ownership history after upserting the extract on (vehicle, start) and closing superseded open intervals.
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
SELECT ownership_key, vehicle_id, current_owner_customer_key, owner_type, transfer_reason, ownership_start_date,
       end2 AS ownership_end_date, end2 IS NULL AS is_current_owner, registration_number, registration_country,
       _source_system
FROM c
