-- Active campaigns that each golden vehicle is enrolled in, without a completed or excluded enrolment there.
WITH golden AS (SELECT DISTINCT vehicle_id, vehicle_golden_key FROM (@golden_record)),
enrolled AS (
    SELECT g.vehicle_id, c.campaign_id, f.status, f.campaign_key, l.enrolment_date
    FROM (@sync_completions) f
    JOIN (@load_enrolments) l USING (campaign_key, vehicle_golden_key)
    JOIN golden g USING (vehicle_golden_key)
    JOIN recall_campaign c ON c.campaign_key = f.campaign_key AND c.campaign_status = 'ACTIVE'
), still_open AS (
    SELECT vehicle_id, campaign_id, min(enrolment_date) AS first_day FROM enrolled GROUP BY vehicle_id, campaign_id
    HAVING count(*) FILTER (WHERE status IN ('COMPLETED', 'EXCLUDED')) = 0
)
SELECT v.vehicle_id, coalesce(list(o.campaign_id ORDER BY o.campaign_id) FILTER (WHERE o.campaign_id IS NOT NULL), []) AS open_campaigns,
       min(first_day) AS oldest_enrolment
FROM (SELECT DISTINCT vehicle_id FROM golden) v LEFT JOIN still_open o USING (vehicle_id)
GROUP BY v.vehicle_id
