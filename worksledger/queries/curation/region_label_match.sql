-- uses: label_matches
SELECT label AS region_label, match_status, region_code, region_name, count(*) AS contracts
FROM staged_contracts JOIN label_matches ON label = region
GROUP BY ALL
