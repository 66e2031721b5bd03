-- uses: published_rows
WITH pairs AS (
    SELECT
        row_id, run_id, contract_id, unnest(['infra_type_1', 'latitude_1', 'longitude_1']) AS copy_name,
        unnest([
            nullif(trim(infra_type, $white_space), ''),
            if(isnan(latitude), NULL, latitude)::VARCHAR, if(isnan(longitude), NULL, longitude)::VARCHAR
        ]) AS original,
        unnest([
            nullif(trim(infra_type_1, $white_space), ''),
            if(isnan(latitude_1), NULL, latitude_1)::VARCHAR, if(isnan(longitude_1), NULL, longitude_1)::VARCHAR
        ]) AS copied
    FROM published_rows
)
SELECT row_id, run_id, contract_id, 'W_DUPLICATE_COLUMN_MISMATCH:' || copy_name AS warning_code
FROM pairs
WHERE original IS DISTINCT FROM copied AND NOT coalesce(
    regexp_full_match(original || copied, '[0-9eE.+-]+') AND try_cast(original AS DOUBLE) = try_cast(copied AS DOUBLE),
    false
)
