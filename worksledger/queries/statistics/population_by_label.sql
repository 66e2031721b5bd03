-- uses: label_matches
SELECT
    run_id, geo_code, measure_name, label AS source_label, match_status, region_code,
    try_cast(round_even(figure, 0) AS BIGINT) AS population
FROM census_cells JOIN label_matches ON label = trim(ltrim(trim(geo_label, $white_space), '.'), $white_space)
