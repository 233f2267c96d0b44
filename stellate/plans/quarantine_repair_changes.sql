-- Every change row failing a row check, with its messages in rule order.
WITH c AS (
    SELECT *, list_filter([
        CASE WHEN repair_order_id IS NULL OR regexp_replace(repair_order_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN 'REPAIR_ORDER_ID missing' END,
        CASE WHEN NOT coalesce(repair_status IN ('OPEN', 'IN_PROGRESS', 'COMPLETED', 'CANCELLED'), false) THEN 'STATUS unknown' END,
        CASE WHEN CASE WHEN regexp_full_match(repair_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(repair_start_date, '%Y-%m-%d')::DATE END IS NULL THEN 'START_DATE invalid' END,
        CASE WHEN repair_end_date IS NOT NULL AND CASE WHEN regexp_full_match(repair_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(repair_end_date, '%Y-%m-%d')::DATE END IS NULL THEN 'END_DATE invalid' END,
        CASE WHEN parts_cost IS NOT NULL AND NOT regexp_full_match(parts_cost, '-?[0-9]+(\.[0-9]+)?') THEN 'PARTS_COST invalid' END,
        CASE WHEN labour_hours IS NOT NULL AND NOT regexp_full_match(labour_hours, '-?[0-9]+(\.[0-9]+)?') THEN 'LABOUR_HOURS invalid' END,
        CASE WHEN qc_pass_flag IS NOT NULL AND qc_pass_flag NOT IN ('Y', 'N') THEN 'QC_FLAG invalid' END,
        CASE WHEN CASE WHEN regexp_full_match(last_modified_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(last_modified_date, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END IS NULL THEN 'MODIFIED invalid' END], lambda x: x IS NOT NULL) AS errors
    FROM repair_order_changes
)
SELECT repair_order_id, last_modified_date, extract_timestamp, repair_status, parts_cost, errors FROM c WHERE len(errors) > 0
