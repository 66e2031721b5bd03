-- uses: listing_items
WITH compared AS (
    SELECT *, json_keys(item) AS found, ['contractId', 'status', 'budget', 'progress', 'region'] AS agreed
    FROM listing_items
),
named AS (
    SELECT *, unnest(list_distinct(found || agreed)) AS field_name FROM compared
)
SELECT
    source_name, run_id, field_name, if(field_name IN agreed, 'missing', 'unexpected') AS problem,
    count(*) AS records, min(page) AS first_page
FROM named
WHERE (field_name IN agreed) <> (field_name IN found)
GROUP BY ALL
