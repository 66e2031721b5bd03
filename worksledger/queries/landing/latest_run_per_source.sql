SELECT
    source_name, run_id AS latest_run_id, count(*) OVER (PARTITION BY source_name) AS runs,
    count(*) AS files, sum(strlen(content))::BIGINT AS size_bytes
FROM landed_files
GROUP BY source_name, run_id
QUALIFY run_id = max(run_id) OVER (PARTITION BY source_name)
