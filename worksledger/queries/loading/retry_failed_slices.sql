-- uses: batch_values_judged
WITH slices AS (
    SELECT
        max(load_id) AS failed_load_id, load_year, load_month,
        row_number() OVER (ORDER BY load_year, load_month NULLS LAST) AS turn
    FROM partition_loads
    GROUP BY load_year, load_month
    HAVING arg_max(status, load_id) = 'failed'
),
offered AS (
    SELECT
        turn, contract_id, record_hash,
        coalesce(id_code, value_codes) IS NULL AND count(*) OVER (PARTITION BY turn, trimmed_id) = 1 AS is_accepted
    FROM batch_values_judged JOIN slices
        ON year(start_date) = load_year AND month(start_date) = coalesce(load_month, month(start_date))
),
compared AS (
    SELECT
        offered.*,
        coalesce(
            lag(offered.record_hash) OVER (PARTITION BY contract_id, is_accepted ORDER BY turn), target.record_hash
        ) AS hash_before
    FROM offered LEFT JOIN loaded_contracts AS target USING (contract_id)
)
SELECT
    failed_load_id, load_year, load_month, count(is_accepted) AS rows_read,
    count(*) FILTER (is_accepted AND hash_before IS NULL) AS records_inserted,
    count(*) FILTER (is_accepted AND hash_before <> record_hash) AS records_updated,
    count(*) FILTER (NOT is_accepted) AS records_quarantined,
    if(rows_read > 0, 'success', 'failed') AS status
FROM slices LEFT JOIN compared USING (turn)
GROUP BY failed_load_id, load_year, load_month
