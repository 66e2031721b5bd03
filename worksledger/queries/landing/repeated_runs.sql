WITH runs AS (
    SELECT source_name, run_id, count(*) AS files, list([file_name, content] ORDER BY file_name) AS everything
    FROM landed_files
    GROUP BY ALL
)
SELECT
    source_name, run_id, files,
    min(run_id) OVER (PARTITION BY source_name, everything) AS first_run_id,
    first_run_id <> run_id AS is_repeat
FROM runs
