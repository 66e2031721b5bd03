-- uses: refreshed_rows
WITH arrivals AS (
    SELECT *, run_id = min(run_id) OVER (PARTITION BY contract_id, is_loadable) AS is_first FROM refreshed_rows
),
built AS (
    SELECT
        row_number() OVER (ORDER BY run_id)::INT AS submission, run_id, 'built' AS outcome,
        count(*) FILTER (is_loadable) AS rows_loadable, count(*) FILTER (is_loadable AND is_first) AS inserted,
        rows_loadable - inserted AS updated, 0::BIGINT AS unchanged,
        sum(inserted) OVER (ORDER BY run_id)::BIGINT AS target_rows
    FROM arrivals
    GROUP BY run_id
)
SELECT * FROM built
UNION ALL
SELECT submission + 1, run_id, 'unchanged', rows_loadable, 0, 0, rows_loadable, target_rows
FROM built
WHERE run_id = (SELECT max(run_id) FROM built)
