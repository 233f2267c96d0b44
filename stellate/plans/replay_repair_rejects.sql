-- Repair fact after a replay; orders whose dealer is in no file up to the cut come in from the reject log.
WITH fact AS (@load_repair_orders), dim AS (@load_dealer_dim), early AS (
    SELECT trim(dealer_id, ' ' || chr(9)) AS dealer_id FROM dealer_landing
    WHERE load_date ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND try_strptime(load_date, '%Y-%m-%d') IS NOT NULL
      AND try_strptime(regexp_extract(source_file, '([0-9]{8})[^/]*$', 1), '%Y%m%d') BETWEEN DATE '2020-01-02' AND DATE '2024-12-31')
SELECT repair_order_key, dealer_id, campaign_key, vehicle_golden_key, repair_status, fact.repair_start_date, repair_end_date, qc_pass_flag,
       parts_cost, source_modified_at, dealer_id NOT IN (SELECT dealer_id FROM early WHERE dealer_id IS NOT NULL) AS replayed
FROM fact JOIN dim USING (dealer_key)
