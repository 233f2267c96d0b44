-- Vehicles holding more than one current-owner row.
SELECT vehicle_id, count(*) AS current_rows
FROM vehicle_ownership WHERE is_current_owner = true
GROUP BY vehicle_id HAVING count(*) > 1
