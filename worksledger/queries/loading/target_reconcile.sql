-- uses: batch_judged
WITH problems AS (
    SELECT
        contract_id, expected.start_date,
        CASE
            WHEN target.contract_id IS NULL THEN 'missing'
            WHEN expected.contract_id IS NULL THEN 'extra'
            ELSE 'hash_differs'
        END AS problem,
        if(problem = 'extra', 'WARN', 'FAIL') AS severity
    FROM (SELECT * FROM batch_judged WHERE error_codes IS NULL) AS expected
    FULL JOIN loaded_contracts AS target USING (contract_id)
    WHERE expected.record_hash IS DISTINCT FROM target.record_hash
)
SELECT 'full' AS check_scope, contract_id, problem, severity FROM problems
UNION ALL
SELECT '2023-5', contract_id, problem, severity FROM problems WHERE strftime(start_date, '%Y-%m') = '2023-05'
