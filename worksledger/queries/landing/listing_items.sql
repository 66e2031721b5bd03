-- uses: listing_pages
SELECT source_name, run_id, page, generate_subscripts(records, 1)::INT AS record_position, unnest(records) AS item
FROM listing_pages
