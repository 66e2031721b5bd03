-- uses: published_rows
SELECT
    row_id, run_id, contract_id, verified AS raw_text,
    CASE
        WHEN lower(trim(verified, $white_space)) IN ('true', 't', '1', 'yes') THEN true
        WHEN lower(trim(verified, $white_space)) IN ('false', 'f', '0', 'no') THEN false
    END AS is_verified,
    is_verified IS NULL AND coalesce(trim(verified, $white_space), '') <> '' AS is_bad
FROM published_rows
