-- uses: refreshed_rows
WITH counts AS (
    SELECT
        count(*) AS published, count(*) FILTER (is_staged) AS staged, count(*) FILTER (is_curated) AS curated,
        count(*) FILTER (is_curated AND strftime(start_date, '%Y-%m') = '2023-05') AS in_slice,
        count(*) FILTER (is_loadable AND strftime(start_date, '%Y-%m') = '2023-05') AS loaded
    FROM refreshed_rows
    WHERE run_id = (SELECT max(run_id) FROM raw_contracts)
),
steps AS (
    SELECT
        unnest(['stage', 'curate', 'partition', 'load']) AS step,
        unnest([published, staged, curated, in_slice]) AS rows_in,
        unnest([staged, curated, curated, loaded]) AS rows_out
    FROM counts
)
SELECT *, rows_in - rows_out AS rows_quarantined, if(step = 'load' AND rows_in = 0, 'failed', 'success') AS status
FROM steps
