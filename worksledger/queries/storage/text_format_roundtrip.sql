SELECT
    unnest(['csv', 'jsonl']) AS storage_format, contract_id, description, status, infra_year, budget_php, latitude,
    start_date, date_of_award, is_joint_venture, warning_codes
FROM staged_contracts
