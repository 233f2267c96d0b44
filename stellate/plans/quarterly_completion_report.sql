-- Vehicles enrolled and remedied per campaign up to the end of each fiscal quarter (years start in April), without gaps.
WITH counted AS (
    SELECT f.campaign_key, CASE WHEN l.enrolment_date <= DATE '2026-06-30' THEN l.enrolment_date END AS enrolled,
           CASE WHEN f.status = 'COMPLETED' AND f.repair_completion_date <= DATE '2026-06-30' THEN f.repair_completion_date END AS completed
    FROM (@sync_completions) f JOIN (@load_enrolments) l USING (campaign_key, vehicle_golden_key)
    WHERE f.status IS DISTINCT FROM 'EXCLUDED'
), quarters AS (
    SELECT campaign_key, unnest(generate_series(date_trunc('quarter', least(min(enrolled), min(completed))), TIMESTAMP '2026-04-01', INTERVAL 3 MONTH))::DATE AS first_day
    FROM counted GROUP BY campaign_key
), totals AS (
    SELECT q.campaign_key, q.first_day, count(*) FILTER (WHERE enrolled < q.first_day + INTERVAL 3 MONTH) AS enrolled_to_date,
           count(*) FILTER (WHERE completed >= q.first_day AND completed < q.first_day + INTERVAL 3 MONTH) AS completed_in_quarter,
           count(*) FILTER (WHERE completed < q.first_day + INTERVAL 3 MONTH) AS completed_to_date
    FROM quarters q JOIN counted c USING (campaign_key) GROUP BY q.campaign_key, q.first_day
)
SELECT campaign_key, CAST(year(first_day + INTERVAL 9 MONTH) AS BIGINT) AS fiscal_year, CAST(quarter(first_day + INTERVAL 9 MONTH) AS BIGINT) AS fiscal_quarter,
       enrolled_to_date, completed_in_quarter, completed_to_date, completed_to_date / nullif(enrolled_to_date, 0) AS completion_rate
FROM totals
