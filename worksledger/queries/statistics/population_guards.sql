-- uses: population_by_label
WITH cells AS (
    SELECT run_id, 'code' AS match_mode, measure_name, figure, region_code
    FROM census_cells LEFT JOIN official_regions ON geo_code = region_code
    UNION ALL
    SELECT run_id, 'label', measure_name, figure, region_code
    FROM census_cells JOIN population_by_label USING (run_id, geo_code, measure_name)
),
counted AS (
    SELECT *, count(*) OVER region AS cells, count(if(isnan(figure), NULL, figure)) OVER region AS figures
    FROM cells
    WINDOW region AS (PARTITION BY run_id, match_mode, region_code)
),
runs AS (
    SELECT
        run_id, match_mode, count(DISTINCT measure_name) AS measures, count(DISTINCT region_code) AS regions_matched,
        count(DISTINCT region_code) FILTER (cells > 1) AS regions_repeated,
        count(DISTINCT region_code) FILTER (figures = 0) AS regions_without_value,
        list(region_code) AS covered,
        (SELECT coalesce(list(region_code ORDER BY region_code), []) FROM official_regions) AS official
    FROM counted
    GROUP BY run_id, match_mode
)
SELECT
    * EXCLUDE (covered, official),
    list_filter(official, lambda code: NOT list_contains(covered, code)) AS uncovered_codes,
    CASE
        WHEN measures > 1 THEN 'several_measures'
        WHEN regions_repeated > 0 THEN 'repeated_region'
        WHEN regions_matched = 0 THEN 'no_region'
        WHEN regions_matched - regions_without_value < len(official) THEN 'incomplete'
        ELSE 'ok'
    END AS verdict
FROM runs
