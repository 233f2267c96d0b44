-- Ownership rows kept after deleting every vehicle whose master id ends in '7'.
SELECT ownership_key, vehicle_id, current_owner_customer_key, ownership_start_date, ownership_end_date, is_current_owner
FROM vehicle_ownership o
WHERE o.vehicle_id IS NULL
   OR o.vehicle_id NOT IN (SELECT vehicle_id FROM vehicle_master WHERE vehicle_id LIKE '%7')
