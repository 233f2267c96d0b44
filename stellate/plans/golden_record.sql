-- Vehicles with a current build record and a current owner: one row per pair.
SELECT m.vehicle_key AS vehicle_golden_key, m.vehicle_id, m.make, m.model, m.model_year, m.engine_type,
       m.build_date, m.recall_eligible_flag, o.current_owner_customer_key, o.ownership_start_date,
       o.transfer_reason, o.owner_type, 'COMPLETE' AS completeness_state,
       TIMESTAMP '2026-06-30 00:00:00' AS refreshed_at
FROM vehicle_master m
JOIN vehicle_ownership o ON m.vehicle_id = o.vehicle_id
WHERE coalesce(m.is_current, false) AND coalesce(o.is_current_owner, false)
