WITH winners AS (
    SELECT *
    FROM contract_changes
    WHERE trim(contract_id, $white_space) <> '' AND (
        is_deleted OR (
            coalesce(project_cost >= 0, true) AND coalesce(physical_accomplishment BETWEEN 0 AND 100, true)
            AND is_delayed IS NOT NULL AND trim(status_name, $white_space) <> ''
            AND regexp_full_match(record_hash, '[0-9a-f]{64}')
        )
    )
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY changed_at_utc DESC, change_id DESC) = 1
)
SELECT
    contract_id,
    if(is_deleted, NULL, COLUMNS([
        'project_cost', 'physical_accomplishment', 'start_date', 'infra_year', 'is_delayed', 'status_name',
        'record_hash'
    ])),
    is_deleted, change_id AS last_change_id
FROM winners
UNION ALL
SELECT * EXCLUDE (load_run_id, loaded_at_utc), false, NULL FROM loaded_contracts ANTI JOIN winners USING (contract_id)
