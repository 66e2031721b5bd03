-- uses: published_rows
WITH cells AS (
    SELECT
        row_id, run_id, contract_id, unnest(['abc', 'award_amount', 'infra_year']) AS column_name,
        unnest([abc, award_amount, infra_year]) AS raw_text
    FROM published_rows
),
numbers AS (
    SELECT
        *, nullif(trim(raw_text, $white_space), '') AS text, replace(text, ',', '') AS digits,
        if(
            regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
            try_cast(digits AS DOUBLE), NULL
        ) AS number
    FROM cells
)
SELECT
    row_id, run_id, contract_id, column_name, raw_text,
    CASE
        WHEN NOT isfinite(number) THEN NULL
        WHEN column_name <> 'infra_year' OR (number = floor(number) AND abs(number) < 2 ** 63) THEN number
    END AS parsed_value,
    text IS NOT NULL AND parsed_value IS NULL AS is_bad
FROM numbers
