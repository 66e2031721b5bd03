-- The codes that a batch row earns by its own values, whatever else is loaded with it.
SELECT
    *, trim(contract_id, $white_space) AS trimmed_id,
    if(coalesce(trimmed_id, '') = '', 'Q_LOAD_MISSING_CONTRACT_ID', NULL) AS id_code,
    nullif(concat_ws(
        '|',
        if(project_cost < 0, 'Q_LOAD_NEGATIVE_PROJECT_COST', NULL),
        if(physical_accomplishment NOT BETWEEN 0 AND 100, 'Q_LOAD_PROGRESS_OUT_OF_RANGE', NULL),
        if(trim(status_name, $white_space) <> '', NULL, 'Q_LOAD_MISSING_STATUS'),
        if(regexp_full_match(record_hash, '[0-9a-f]{64}'), NULL, 'Q_LOAD_BAD_RECORD_HASH')
    ), '') AS value_codes
FROM load_batch
