-- uses: batch_judged
WITH accepted AS (
    SELECT
        batch.* EXCLUDE (error_codes), 'load_1' AS load_run_id,
        CASE
            WHEN target.contract_id IS NULL THEN 'inserted'
            WHEN target.record_hash = batch.record_hash THEN 'unchanged'
            ELSE 'updated'
        END AS action
    FROM batch_judged AS batch LEFT JOIN loaded_contracts AS target ON target.contract_id = batch.contract_id
    WHERE error_codes IS NULL
)
SELECT * FROM accepted WHERE action <> 'unchanged'
UNION ALL
SELECT target.* EXCLUDE (loaded_at_utc), coalesce(action, 'untouched')
FROM loaded_contracts AS target LEFT JOIN accepted ON target.contract_id = accepted.contract_id
WHERE action IS DISTINCT FROM 'updated'
