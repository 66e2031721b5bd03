-- uses: listing_pages
-- Each step of the recursion fetches one more page of every run that has not ended.
WITH RECURSIVE walk AS (
    SELECT DISTINCT
        source_name, run_id, 0 AS page, NULL::VARCHAR AS status, 0::BIGINT AS pages_stored,
        0::BIGINT AS records_stored, NULL::BIGINT AS total_pages
    FROM landed_files
    UNION ALL
    SELECT
        walk.source_name, walk.run_id, walk.page + 1,
        CASE
            WHEN fetched.page IS NULL THEN 'interrupted'
            WHEN records IS NULL THEN if(has_empty_list, 'complete', 'stopped')
            WHEN fetched.page >= coalesce(walk.total_pages, fetched.total_pages) THEN 'complete'
        END,
        pages_stored + (records IS NOT NULL)::INT,
        records_stored + coalesce(len(records), 0),
        coalesce(walk.total_pages, if(records IS NULL, NULL, fetched.total_pages))
    FROM walk LEFT JOIN listing_pages AS fetched
        ON fetched.source_name = walk.source_name AND fetched.run_id = walk.run_id AND fetched.page = walk.page + 1
    WHERE status IS NULL
)
SELECT * EXCLUDE (page), if(status = 'complete', NULL, page) AS resume_page FROM walk WHERE status IS NOT NULL
