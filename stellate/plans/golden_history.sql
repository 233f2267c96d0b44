-- Build versions and ownership intervals of the same vehicle, for the days that both are in force.
SELECT m.vehicle_id, m.vehicle_key, o.ownership_key, m.make, m.model, m.model_year, m.engine_type, m.recall_eligible_flag,
       o.current_owner_customer_key, o.owner_type, greatest(m.effective_from, o.ownership_start_date) AS valid_from,
       least(m.effective_to, o.ownership_end_date) AS valid_to, m.effective_to IS NULL AND o.ownership_end_date IS NULL AS is_current
FROM (@vehicle_master_history) m JOIN (@merge_ownership) o USING (vehicle_id)
WHERE greatest(m.effective_from, o.ownership_start_date) < coalesce(least(m.effective_to, o.ownership_end_date), DATE '9999-12-31')
