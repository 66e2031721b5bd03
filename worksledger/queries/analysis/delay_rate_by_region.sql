-- uses: ongoing_contracts
SELECT
    region, count(*) AS contracts, count(*) FILTER (is_delayed) AS delayed, 100 * delayed / contracts AS delay_rate_pct,
    row_number() OVER (ORDER BY delay_rate_pct DESC, region)::INT AS rate_rank
FROM ongoing_contracts
GROUP BY region
HAVING count(*) >= 30
