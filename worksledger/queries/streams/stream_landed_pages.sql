-- uses: listing_records
SELECT
    contract_id, source_name, run_id, page, status, budget, progress,
    count(*) OVER (PARTITION BY contract_id) AS times_seen
FROM (SELECT * REPLACE (trim(contract_id, $white_space) AS contract_id) FROM listing_records)
WHERE contract_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY contract_id ORDER BY run_id DESC, source_name DESC, page DESC, record_position DESC
) = 1
