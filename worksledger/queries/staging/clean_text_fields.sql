WITH descriptive AS (
    SELECT
        run_id, contract_id, contract_name, description, category, status, region,
        province AS implementing_office, program_name
    FROM raw_contracts
)
SELECT run_id, nullif(trim(COLUMNS(* EXCLUDE (run_id)), $white_space), '') FROM descriptive
