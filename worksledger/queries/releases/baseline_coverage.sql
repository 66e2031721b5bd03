WITH newest AS (
    SELECT if(json_valid(content), content, 'null') -> '$.data.byStatus' AS by_status
    FROM landed_files
    WHERE file_name = 'stats.json'
    QUALIFY run_id = max(run_id) OVER (PARTITION BY source_name)
),
counts AS (
    SELECT entry.key AS label, entry.value::BIGINT AS portal, 0 AS published
    FROM newest, json_each(by_status) AS entry
    WHERE json_type(by_status) = 'OBJECT' AND entry.type LIKE '%BIGINT'
    UNION ALL
    SELECT status, 0, 1 FROM raw_contracts WHERE run_id = (SELECT max(run_id) FROM raw_contracts)
)
SELECT
    coalesce(nullif(lower(regexp_replace(label, '[^A-Za-z]', '', 'g')), ''), 'missing') AS status_key,
    sum(portal)::BIGINT AS portal_projects, sum(published)::BIGINT AS release_rows,
    portal_projects - release_rows AS shortfall, 100 * release_rows / nullif(portal_projects, 0) AS coverage_pct
FROM counts
GROUP BY status_key
