-- Every extract row failing a check, with its messages in rule order.
WITH golden AS (
    SELECT m.vehicle_key AS vehicle_golden_key, m.vehicle_id, m.make, m.model, m.model_year, m.engine_type,
           m.build_date, m.recall_eligible_flag, o.current_owner_customer_key, o.ownership_start_date,
           o.transfer_reason, o.owner_type
    FROM vehicle_master m JOIN vehicle_ownership o ON m.vehicle_id = o.vehicle_id
    WHERE coalesce(m.is_current, false) AND coalesce(o.is_current_owner, false)
)
, c AS (
    SELECT *, list_filter([
        CASE WHEN campaign_id IS NULL OR campaign_id NOT IN (SELECT campaign_id FROM recall_campaign) THEN 'CAMPAIGN unknown' END,
        CASE WHEN vehicle_id IS NULL OR vehicle_id NOT IN (SELECT vehicle_id FROM golden) THEN 'VEHICLE not golden' END,
        CASE WHEN enrolment_status IS NOT NULL AND enrolment_status NOT IN ('ELIGIBLE', 'ENROLLED', 'EXCLUDED') THEN 'STATUS unknown' END,
        CASE WHEN CASE WHEN regexp_full_match(enrolment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(enrolment_date, '%Y-%m-%d')::DATE END IS NULL THEN 'ENROLMENT_DATE invalid' END,
        CASE WHEN CASE WHEN regexp_full_match(extract_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(extract_date, '%Y-%m-%d')::DATE END IS NULL THEN 'EXTRACT_DATE invalid' END], lambda x: x IS NOT NULL) AS errors
    FROM enrolment_extract
)
SELECT vehicle_id, campaign_id, enrolment_status, enrolment_date, extract_date, errors FROM c WHERE len(errors) > 0
