-- Changes extracted after the 2025-06-01 run but modified on or before that run's mark.
WITH feed AS (
    SELECT *, CASE WHEN regexp_full_match(last_modified_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(last_modified_date, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS modified_at, CASE WHEN regexp_full_match(extract_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(extract_timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS extracted_at
    FROM repair_order_changes
)
, m AS (SELECT max(modified_at) AS mark FROM feed WHERE extracted_at <= TIMESTAMP '2025-06-01 00:00:00')
SELECT repair_order_id, modified_at, extracted_at, CAST(epoch(extracted_at) - epoch(modified_at) AS BIGINT) AS lag_seconds
FROM feed, m WHERE extracted_at > TIMESTAMP '2025-06-01 00:00:00' AND modified_at <= m.mark
