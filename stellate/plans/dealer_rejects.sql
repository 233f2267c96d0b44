-- One reject per landed dealer row failing a rejecting rule, with the row as a UTF-8 JSON payload.
WITH landed AS (
    SELECT *,
           regexp_replace(dealer_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed_id,
           try_strptime(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '[0-9]{8}'), '%Y%m%d')::DATE AS file_date,
           CASE WHEN regexp_full_match(load_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(load_date, '%Y-%m-%d')::DATE END AS load_day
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
, bad AS (
    SELECT source_file,
           coalesce(trimmed_id, '<null>') || ': ' || CAST(to_json(errors) AS VARCHAR) AS reject_reason,
           encode(CAST(to_json(struct_pack(DEALER_ID := dealer_id, DEALER_NAME := dealer_name, DEALER_TYPE := dealer_type,
                  REGION_CODE := region_code, COUNTRY_CODE := country_code, PARENT_DEALER_ID := parent_dealer_id,
                  ADDRESS_LINE_1 := address_line_1, ADDRESS_LINE_2 := address_line_2, CITY := city,
                  POSTAL_CODE := postal_code, PHONE := phone, EMAIL := email, LOAD_DATE := load_date)) AS VARCHAR)) AS raw_row_data
    FROM checked WHERE rejected AND file_date > DATE '2020-01-01'
)
SELECT epoch_us(TIMESTAMP '2026-06-30 00:00:00') + row_number() OVER (ORDER BY source_file, reject_reason, raw_row_data) AS reject_id,
       CAST(1 AS BIGINT) AS batch_id, 'EXT_DEALER_MASTER' AS source_system, 'STG_DEALER_MASTER' AS source_table,
       reject_reason, raw_row_data, TIMESTAMP '2026-06-30 00:00:00' AS rejected_at
FROM bad
