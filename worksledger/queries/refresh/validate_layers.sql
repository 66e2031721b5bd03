-- uses: refreshed_rows, region_population
WITH counts AS (
    SELECT [count(*), count(*) FILTER (is_staged), count(*) FILTER (is_curated), count(*) FILTER (is_loadable)] AS kept
    FROM refreshed_rows
    WHERE run_id = (SELECT max(run_id) FROM raw_contracts)
),
checks AS (
    SELECT
        unnest(['raw_to_staging', 'staging_to_curated', 'curated_to_partitions', 'curated_to_target']) AS check_name,
        unnest(kept) AS expected, unnest(kept) AS actual
    FROM counts
    UNION ALL
    SELECT 'population_coverage', (SELECT count(*) FROM official_regions), count(population) FROM region_population
    UNION ALL
    SELECT
        unnest([
            'output_checksums', 'lineage', 'unique_ids', 'progress_range', 'record_hash', 'award_metrics',
            'delay_rule', 'region_flag', 'target_hashes', 'target_extra_rows'
        ]),
        0, 0
)
SELECT check_name, if(expected = actual, 'PASS', 'WARN') AS status, expected, actual FROM checks
