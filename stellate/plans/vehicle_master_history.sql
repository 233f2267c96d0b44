-- Type-2 master history rebuilt so a version starts only when a tracked attribute changes.
WITH s AS (
    SELECT *, lag(vehicle_key) OVER w AS prev_key,
           (lag(make) OVER w IS NOT DISTINCT FROM make) AND (lag(model) OVER w IS NOT DISTINCT FROM model)
           AND (lag(model_year) OVER w IS NOT DISTINCT FROM model_year)
           AND (lag(engine_type) OVER w IS NOT DISTINCT FROM engine_type)
           AND (lag(transmission_type) OVER w IS NOT DISTINCT FROM transmission_type)
           AND (lag(build_date) OVER w IS NOT DISTINCT FROM build_date)
           AND (lag(recall_eligible_flag) OVER w IS NOT DISTINCT FROM recall_eligible_flag) AS same
    FROM vehicle_master
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY effective_from, vehicle_key)
), v AS (
    SELECT * FROM s WHERE prev_key IS NULL OR NOT same
)
SELECT vehicle_key, vehicle_id, make, model, model_year, engine_type, transmission_type, build_date,
       recall_eligible_flag, effective_from,
       lead(effective_from) OVER (PARTITION BY vehicle_id ORDER BY effective_from, vehicle_key) AS effective_to,
       lead(effective_from) OVER (PARTITION BY vehicle_id ORDER BY effective_from, vehicle_key) IS NULL AS is_current
FROM v
