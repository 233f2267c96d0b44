-- Next mark of each feed: the greatest of its old mark and its greatest parsable value.
WITH feed AS (
    SELECT *, CASE WHEN regexp_full_match(last_modified_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(last_modified_date, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS modified_at, CASE WHEN regexp_full_match(extract_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(extract_timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS extracted_at
    FROM repair_order_changes
)
SELECT 'ownership' AS feed, '2018-01-01' AS old_mark,
       strftime(greatest(max(ownership_start_date), DATE '2018-01-01'), '%Y-%m-%d') AS new_mark FROM ownership_extract
UNION ALL
SELECT 'dealer', '2020-01-01',
       strftime(greatest(max(try_strptime(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '[0-9]{8}'), '%Y%m%d')::DATE),
                         DATE '2020-01-01'), '%Y-%m-%d') FROM dealer_landing
UNION ALL
SELECT 'enrolment', '2024-01-01', strftime(greatest(max(CASE WHEN regexp_full_match(extract_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(extract_date, '%Y-%m-%d')::DATE END), DATE '2024-01-01'), '%Y-%m-%d') FROM enrolment_extract
UNION ALL
SELECT 'repair', '2024-01-01T00:00:00',
       strftime(greatest(max(modified_at), TIMESTAMP '2024-01-01 00:00:00'), '%Y-%m-%dT%H:%M:%S') FROM feed
