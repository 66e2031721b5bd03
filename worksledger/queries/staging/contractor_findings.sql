-- uses: typed_rows
SELECT
    row_id, run_id, published_id AS contract_id,
    unnest(list_distinct([
        if(contractor IS NULL AND status IS DISTINCT FROM 'For Procurement', 'W_CONTRACTOR_MISSING', NULL),
        if(contractor IS NULL AND winner_names IS NOT NULL, 'W_WINNER_NAMES_WITHOUT_CONTRACTOR', NULL),
        if(contractor IS NOT NULL AND winner_names IS NULL, 'W_WINNER_NAMES_MISSING', NULL),
        if(winner_names <> rebuilt_names, 'W_WINNER_NAMES_MISMATCH', NULL),
        if(any_unnumbered, 'W_CONTRACTOR_ID_MISSING', NULL),
        if(any_truncated, 'W_CONTRACTOR_NAME_TRUNCATED', NULL),
        if(any_repeated, 'W_CONTRACTOR_DUPLICATE_MEMBER', NULL)
    ])) AS warning_code
FROM typed_rows
