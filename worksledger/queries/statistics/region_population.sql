-- uses: official_regions
WITH newest AS (
    SELECT * FROM census_cells WHERE run_id = (SELECT max(run_id) FROM census_cells)
)
SELECT
    region_code, region_name, trim(ltrim(trim(geo_label, $white_space), '.'), $white_space) AS source_label,
    try_cast(round_even(figure, 0) AS BIGINT) AS population, 'Parameter: ' || measure_name AS census_period
FROM newest JOIN official_regions ON geo_code = region_code
WHERE (SELECT count(DISTINCT measure_name) FROM newest) = 1
