-- uses: contract_metrics
SELECT
    coalesce(status_name, 'Missing') AS status_name, count(*) AS contracts,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM contract_metrics
GROUP BY 1
