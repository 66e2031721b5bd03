-- uses: contract_metrics
SELECT * REPLACE (coalesce(region, 'Unknown') AS region, coalesce(category, 'Unknown') AS category)
FROM contract_metrics
WHERE status_name = 'On-Going'
