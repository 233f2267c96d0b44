-- Each vehicle's build record in force on 2025-01-01; latest start then greatest key wins.
SELECT vehicle_id, vehicle_key, make, model, model_year, engine_type, recall_eligible_flag, effective_from, effective_to
FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY effective_from DESC, vehicle_key DESC) AS rn
    FROM vehicle_master
    WHERE effective_from <= DATE '2025-01-01' AND (effective_to IS NULL OR DATE '2025-01-01' < effective_to)
) WHERE rn = 1
