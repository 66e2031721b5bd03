WITH verdicts AS (
    SELECT
        source_name, run_id, file_name,
        CASE
            WHEN count(line.sha256) = 0 THEN 'unlisted'
            WHEN count(content) = 0 THEN 'missing'
            WHEN bool_or(line.sha256 <> sha256(content)) THEN 'modified'
            ELSE 'ok'
        END AS verdict,
        count(line.sha256) AS manifest_lines
    FROM landed_files FULL JOIN landing_manifest AS line USING (source_name, run_id, file_name)
    GROUP BY ALL
)
SELECT *, bool_or(verdict = 'ok') OVER run AND bool_and(verdict IN ('ok', 'unlisted')) OVER run AS run_verified
FROM verdicts
WINDOW run AS (PARTITION BY source_name, run_id)
