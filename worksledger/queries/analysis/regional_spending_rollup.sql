-- uses: curated_rows
SELECT
    CASE grouping(region_code, infra_year) WHEN 0 THEN 'region_year' WHEN 1 THEN 'region' ELSE 'total' END AS grain,
    region_code, infra_year, count(*) AS contracts, count(*) FILTER (is_delayed) AS delayed,
    coalesce(sum(project_cost), 0) AS total_cost, coalesce(sum(award_savings_php), 0) AS total_award_savings
FROM curated_rows
GROUP BY ROLLUP (region_code, infra_year)
HAVING count(*) > 0
