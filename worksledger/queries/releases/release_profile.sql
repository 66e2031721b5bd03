SELECT
    run_id, count(*) AS row_count, (SELECT count(*) - 1 FROM (DESCRIBE raw_contracts))::INT AS column_count,
    count(*) - count(id) AS missing_ids, count(DISTINCT id) AS distinct_ids, distinct_ids = row_count AS key_is_unique,
    100 * avg((infra_type IS NOT DISTINCT FROM infra_type_1)::INT) AS infra_type_equal_pct,
    100 * avg((latitude IS NOT DISTINCT FROM latitude_1)::INT) AS latitude_equal_pct,
    100 * avg((longitude IS NOT DISTINCT FROM longitude_1)::INT) AS longitude_equal_pct
FROM (SELECT *, nullif(trim(contract_id, $white_space), '') AS id FROM raw_contracts)
GROUP BY run_id
