-- Violations of the vehicle tables' declared unique keys.
SELECT 'vehicle_key' AS check_name, coalesce(CAST(vehicle_key AS VARCHAR), '<null>') AS key_value, count(*) AS rows
FROM vehicle_master GROUP BY vehicle_key HAVING count(*) > 1 OR vehicle_key IS NULL
UNION ALL
SELECT 'ownership_key', coalesce(CAST(ownership_key AS VARCHAR), '<null>'), count(*)
FROM vehicle_ownership GROUP BY ownership_key HAVING count(*) > 1 OR ownership_key IS NULL
UNION ALL
SELECT 'ownership_natural',
       coalesce(vehicle_id, '<null>') || '|' || coalesce(CAST(ownership_start_date AS VARCHAR), '<null>'), count(*)
FROM vehicle_ownership GROUP BY vehicle_id, ownership_start_date
HAVING count(*) > 1 OR vehicle_id IS NULL OR ownership_start_date IS NULL
