-- Reject rows for vehicles current on one side only; ids continue from the run clock in microseconds.
WITH m AS (SELECT vehicle_key, vehicle_id FROM vehicle_master WHERE coalesce(is_current, false)),
o AS (SELECT ownership_key, vehicle_id FROM vehicle_ownership WHERE coalesce(is_current_owner, false)),
orphans AS (
    SELECT vehicle_id, 'MASTER_ONLY' AS state, vehicle_key AS side_key FROM m
    WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.vehicle_id = m.vehicle_id)
    UNION ALL
    SELECT vehicle_id, 'OWNERSHIP_ONLY', ownership_key FROM o
    WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.vehicle_id = o.vehicle_id)
)
SELECT epoch_us(TIMESTAMP '2026-06-30 00:00:00') + row_number() OVER (ORDER BY state, vehicle_id, side_key) AS reject_id,
       CAST(1 AS BIGINT) AS batch_id, 'DATAFORM' AS source_system, 'PKG_MERGE_VEHICLE_GOLDEN' AS source_table,
       vehicle_id || ' — ' || state AS reject_reason, TIMESTAMP '2026-06-30 00:00:00' AS rejected_at
FROM orphans
