-- Transitive closure of the current dealer hierarchy, stopping before any revisit.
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
), accepted AS (
    SELECT * FROM checked WHERE file_date > DATE '2020-01-01' AND NOT rejected
), picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY trimmed_id, load_day
            ORDER BY file_date DESC, source_file DESC, dealer_name DESC NULLS LAST, dealer_type DESC NULLS LAST,
                     region_code DESC NULLS LAST, country_code DESC NULLS LAST, parent_dealer_id DESC NULLS LAST,
                     address_line_1 DESC NULLS LAST, city DESC NULLS LAST, postal_code DESC NULLS LAST,
                     phone DESC NULLS LAST, email DESC NULLS LAST) AS rn
        FROM accepted) WHERE rn = 1
), staged AS (
    SELECT row_number() OVER (ORDER BY load_day, trimmed_id) AS stg_id, CAST(1 AS BIGINT) AS batch_id,
           trimmed_id AS dealer_id, dealer_name, dealer_type, region_code, country_code, parent_dealer_id,
           address_line_1, city, postal_code, phone, email, load_day AS load_date, true AS is_valid,
           CAST(to_json(errors) AS VARCHAR) AS validation_errors, source_file AS _source_file
    FROM picked
), dim0 AS (
    SELECT row_number() OVER (ORDER BY dealer_id, load_date) AS dealer_key, dealer_id, dealer_name, dealer_type,
           region_code, country_code, parent_dealer_id, parent_dealer_id IS NULL AS is_root,
           load_date AS effective_from,
           lead(load_date) OVER (PARTITION BY dealer_id ORDER BY load_date) AS effective_to,
           'ORACLE_DW' AS _source_system
    FROM staged WHERE load_date > DATE '2020-01-01'
), dim AS (
    SELECT dealer_key, dealer_id, dealer_name, dealer_type, region_code, country_code, parent_dealer_id, is_root,
           effective_from, effective_to, effective_to IS NULL AS is_current, _source_system
    FROM dim0
), cur AS (
    SELECT dealer_id, parent_dealer_id FROM dim WHERE is_current
), anc AS (
    SELECT a.dealer_id, a.ancestor_id, a.depth FROM (
        WITH RECURSIVE walk(dealer_id, ancestor_id, depth, seen) AS (
            SELECT dealer_id, parent_dealer_id, 1, [dealer_id, parent_dealer_id] FROM cur
            WHERE parent_dealer_id IS NOT NULL AND parent_dealer_id <> dealer_id
            UNION ALL
            SELECT w.dealer_id, c.parent_dealer_id, w.depth + 1, list_append(w.seen, c.parent_dealer_id)
            FROM walk w JOIN cur c ON c.dealer_id = w.ancestor_id
            WHERE c.parent_dealer_id IS NOT NULL AND NOT list_contains(w.seen, c.parent_dealer_id)
        ) SELECT * FROM walk) a
)
SELECT dealer_id, ancestor_id, CAST(depth AS BIGINT) AS depth FROM anc
