-- Landed dealer rows per file, and how many of them fail each rejecting rule.
WITH rows AS (
    SELECT source_file, dealer_id, load_date,
           try_strptime(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '[0-9]{8}'), '%Y%m%d')::DATE AS file_date
    FROM dealer_landing
), failed AS (
    SELECT source_file, 'DEALER_ID is null' AS rule FROM rows WHERE file_date > DATE '2020-01-01' AND dealer_id IS NULL
    UNION ALL
    SELECT source_file, 'DEALER_ID is blank' FROM rows
    WHERE file_date > DATE '2020-01-01' AND regexp_full_match(dealer_id, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
    UNION ALL
    SELECT source_file, 'LOAD_DATE is invalid' FROM rows
    WHERE file_date > DATE '2020-01-01'
      AND NOT coalesce(regexp_full_match(load_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(load_date, '%Y-%m-%d') IS NOT NULL, false)
)
SELECT source_file, rule, count(*) AS rejects, (SELECT count(*) FROM rows r WHERE r.source_file = f.source_file) AS landed_rows
FROM failed f GROUP BY source_file, rule
