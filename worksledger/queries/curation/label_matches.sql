-- uses: region_match_keys
WITH direct AS (
    SELECT DISTINCT label, region_code, region_name
    FROM (SELECT label, unnest(keys) AS match_key FROM name_keys) JOIN region_match_keys USING (match_key)
),
alias_targets AS (
    SELECT 'REGION IV-B' AS normalised, region_code, region_name
    FROM official_regions JOIN name_keys ON label = region_name
    WHERE contains(name_keys.normalised, 'SOLVETRA')
),
candidates AS (
    SELECT * FROM direct
    UNION ALL
    SELECT label, region_code, region_name
    FROM name_keys JOIN alias_targets USING (normalised)
    WHERE label NOT IN (SELECT label FROM direct)
)
SELECT
    label, CASE count(region_code) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS match_status,
    if(count(region_code) = 1, min(region_code), NULL) AS region_code,
    if(count(region_code) = 1, min(region_name), NULL) AS region_name
FROM name_keys LEFT JOIN candidates USING (label)
GROUP BY label
