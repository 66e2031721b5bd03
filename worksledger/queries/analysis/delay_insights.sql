-- uses: delay_rate_by_region, delays_per_capita
(
    SELECT 'highest_delay_rate' AS fact, region, delay_rate_pct AS fact_value, contracts
    FROM delay_rate_by_region ORDER BY delay_rate_pct DESC, region LIMIT 1
)
UNION ALL (
    SELECT 'lowest_delay_rate', region, delay_rate_pct, contracts
    FROM delay_rate_by_region ORDER BY delay_rate_pct, region LIMIT 1
)
UNION ALL (
    SELECT 'most_delayed_per_100k', region_name, delayed_per_100k, delayed
    FROM delays_per_capita WHERE contracts > 0 ORDER BY delayed_per_100k DESC, region_name, region_code LIMIT 1
)
UNION ALL (
    SELECT 'fewest_delayed_per_100k', region_name, delayed_per_100k, delayed
    FROM delays_per_capita WHERE contracts > 0 ORDER BY delayed_per_100k, region_name, region_code LIMIT 1
)
UNION ALL
SELECT 'no_contracts', region_name, NULL, 0 FROM delays_per_capita WHERE contracts = 0
