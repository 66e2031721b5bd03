-- uses: land_source_files, verify_manifests
WITH delivered AS (
    SELECT source_name, run_id, file_name, sha256(content) AS digest,
           CASE WHEN outcome IN ('no_checksum', 'checksum_mismatch') THEN outcome END AS refusal
    FROM landed_files JOIN land_source_files USING (source_name, run_id, file_name)
    QUALIFY run_id = max(run_id) OVER (PARTITION BY source_name)
), runs AS (
    SELECT DISTINCT source_name, run_id, run_verified FROM verify_manifests
)
SELECT d.source_name, d.run_id, d.file_name,
       coalesce(d.refusal, CASE WHEN line.run_id = d.run_id THEN 'stored'
                                WHEN runs.run_verified THEN 'unchanged' ELSE 'store_damaged' END) AS outcome,
       line.run_id AS holding_run_id, line.url, line.fetched_at_utc
FROM delivered d
LEFT JOIN landing_manifest line ON d.refusal IS NULL AND line.source_name = d.source_name AND (
    (line.run_id < d.run_id AND line.sha256 = d.digest) OR (line.run_id = d.run_id AND line.file_name = d.file_name))
LEFT JOIN runs ON runs.source_name = line.source_name AND runs.run_id = line.run_id
QUALIFY row_number() OVER (
    PARTITION BY d.source_name, d.file_name ORDER BY line.run_id, line.fetched_at_utc, line.url) = 1
