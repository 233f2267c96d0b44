-- Durable keys: golden vehicle ids numbered in binary string order.
WITH g AS (
    SELECT m.vehicle_key, m.vehicle_id
    FROM vehicle_master m JOIN vehicle_ownership o ON m.vehicle_id = o.vehicle_id
    WHERE coalesce(m.is_current, false) AND coalesce(o.is_current_owner, false)
)
SELECT row_number() OVER (ORDER BY vehicle_id) AS durable_key, vehicle_id, min(vehicle_key) AS first_golden_key
FROM g GROUP BY vehicle_id
