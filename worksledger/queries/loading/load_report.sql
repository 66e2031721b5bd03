-- uses: load_full_upsert
WITH counts AS (
    SELECT
        (SELECT count(*) FROM load_batch) AS rows_read,
        (SELECT count(error_codes) FROM batch_judged) AS rows_quarantined,
        count(*) FILTER (action = 'inserted') AS new, count(*) FILTER (action = 'updated') AS changed,
        count(*) FILTER (action = 'unchanged') AS same, count(*) AS target_rows
    FROM load_full_upsert
)
SELECT
    unnest([1, 2]) AS attempt, rows_read, rows_read - rows_quarantined AS rows_loadable, rows_quarantined,
    unnest([new, 0]) AS inserted, unnest([changed, 0]) AS updated, unnest([same, new + changed + same]) AS unchanged,
    target_rows
FROM counts
