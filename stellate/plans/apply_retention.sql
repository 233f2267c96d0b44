-- Reject-log rows rejected (UTC date) after 2026-06-30 minus 180 days.
SELECT reject_id, source_system, rejected_at, reprocessed_flag FROM reject_log
WHERE CAST(timezone('UTC', rejected_at) AS DATE) > DATE '2026-06-30' - INTERVAL 180 DAY
