-- Every master version beside every ownership interval; "master is current" is part of the match.
SELECT coalesce(m.vehicle_key, o.ownership_key) AS vehicle_golden_key,
       coalesce(m.vehicle_id, o.vehicle_id) AS vehicle_id,
       m.make, m.model, m.model_year, m.engine_type, m.build_date, m.recall_eligible_flag,
       o.current_owner_customer_key, o.ownership_start_date, o.transfer_reason,
       CASE WHEN m.vehicle_key IS NULL THEN 'OWNERSHIP_ONLY'
            WHEN o.ownership_key IS NULL THEN 'MASTER_ONLY' ELSE 'COMPLETE' END AS completeness_state,
       TIMESTAMP '2026-06-30 00:00:00' AS refreshed_at
FROM vehicle_master m
FULL JOIN vehicle_ownership o ON m.vehicle_id = o.vehicle_id AND m.is_current = true
