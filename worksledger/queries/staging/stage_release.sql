-- uses: judged_rows
SELECT
    contract_id, contract_name, status, region, implementing_office, infra_year, budget_php, abc_php,
    award_amount_php, progress_pct, start_date, expiry_date, date_of_award, is_verified, contractor_count,
    is_joint_venture, bidder_count, warning_codes, run_id AS raw_run_id
FROM judged_rows
WHERE error_codes IS NULL AND run_id = (SELECT max(run_id) FROM raw_contracts)
