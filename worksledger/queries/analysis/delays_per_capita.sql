-- uses: curated_rows, region_population
SELECT
    region_code, people.region_name, population, count(contract_id) AS contracts,
    count(*) FILTER (status_name = 'On-Going') AS ongoing, count(*) FILTER (is_delayed) AS delayed,
    round_even(contracts * 10000000 / population, 0) / 100 AS contracts_per_100k,
    round_even(ongoing * 10000000 / population, 0) / 100 AS ongoing_per_100k,
    round_even(delayed * 10000000 / population, 0) / 100 AS delayed_per_100k
FROM region_population AS people LEFT JOIN curated_rows USING (region_code)
WHERE population > 0
GROUP BY region_code, people.region_name, population
