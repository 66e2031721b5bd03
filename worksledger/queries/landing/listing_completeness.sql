-- uses: listing_records
WITH usable AS (
    SELECT
        source_name, run_id, list(page::BIGINT) AS pages, sum(len(records))::BIGINT AS records,
        arg_min(total_pages, page) AS total_pages,
        arg_min_null(total_count, page) FILTER (total_pages IS NOT NULL) AS total_count
    FROM listing_pages
    WHERE records IS NOT NULL
    GROUP BY ALL
),
contracts AS (
    SELECT source_name, run_id, count(DISTINCT contract_id) AS contracts FROM listing_records GROUP BY ALL
),
runs AS (
    SELECT *, list_filter(range(1, total_pages + 1), lambda number: number NOT IN pages) AS absent
    FROM (SELECT DISTINCT source_name, run_id FROM landed_files)
    LEFT JOIN usable USING (source_name, run_id)
    LEFT JOIN contracts USING (source_name, run_id)
)
SELECT
    source_name, run_id, total_pages, total_count, coalesce(len(pages), 0) AS usable_pages,
    coalesce(records, 0) AS records, coalesce(contracts, 0) AS distinct_contracts,
    len(absent) AS missing_pages, absent[1] AS first_missing_page,
    coalesce(len(absent) = 0 AND contracts = total_count, false) AS is_complete
FROM runs
