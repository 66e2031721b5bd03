WITH checked AS (
    SELECT
        source_name, run_id, file_name, sha256(content) AS digest,
        CASE
            WHEN count(line.sha256) = 0 THEN 'no_checksum'
            WHEN bool_or(lower(trim(line.sha256, $white_space)) <> sha256(content)) THEN 'checksum_mismatch'
        END AS refusal
    FROM landed_files LEFT JOIN landing_manifest AS line USING (source_name, run_id, file_name)
    GROUP BY source_name, run_id, file_name, content
)
SELECT
    source_name, run_id, file_name,
    coalesce(refusal, if(row_number() OVER arrivals = 1, 'stored', 'unchanged')) AS outcome,
    if(refusal IS NULL, first_value(run_id) OVER arrivals, NULL) AS stored_run_id
FROM checked
WINDOW arrivals AS (PARTITION BY source_name, digest, refusal ORDER BY run_id, file_name)
