-- uses: batch_values_judged
SELECT
    * EXCLUDE (trimmed_id, id_code, value_codes),
    nullif(concat_ws(
        '|', id_code, if(count(trimmed_id) OVER (PARTITION BY trimmed_id) > 1, 'Q_LOAD_DUPLICATE_CONTRACT_ID', NULL),
        value_codes
    ), '') AS error_codes
FROM batch_values_judged
