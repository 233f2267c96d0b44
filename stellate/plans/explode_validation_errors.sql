-- One row per landed dealer row and validation message, numbered in rule order.
WITH landed AS (
    SELECT *,
           regexp_replace(dealer_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed_id,
           try_strptime(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '[0-9]{8}'), '%Y%m%d')::DATE AS file_date,
           CASE WHEN regexp_full_match(load_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(load_date, '%Y-%m-%d')::DATE END AS load_day
    FROM dealer_landing
), checked AS (
    SELECT *,
           list_filter([
               CASE WHEN dealer_id IS NULL THEN 'DEALER_ID is null' END,
               CASE WHEN dealer_id IS NOT NULL AND trimmed_id = '' THEN 'DEALER_ID is blank' END,
               CASE WHEN load_day IS NULL THEN 'LOAD_DATE is invalid' END,
               CASE WHEN dealer_name = '' THEN 'DEALER_NAME is empty' END,
               CASE WHEN region_code IS NULL THEN 'REGION_CODE missing' END], lambda x: x IS NOT NULL) AS errors,
           dealer_id IS NULL OR trimmed_id = '' OR load_day IS NULL AS rejected
    FROM landed
)
SELECT source_file, dealer_id, CAST(i AS INTEGER) AS message_no, errors[i] AS message,
       CASE WHEN errors[i] IN ('DEALER_ID is null', 'DEALER_ID is blank', 'LOAD_DATE is invalid') THEN 'reject' ELSE 'warn' END AS severity
FROM checked, range(1, len(errors) + 1) AS r(i)
