-- uses: typed_rows
SELECT
    row_id, run_id, published_id AS contract_id,
    unnest(list_distinct([
        if(status IS NULL, 'W_STATUS_MISSING', NULL),
        if(
            status NOT IN ('Completed', 'On-Going', 'For Procurement', 'Terminated', 'Not Yet Started'),
            'W_STATUS_UNKNOWN', NULL
        ),
        if(progress_pct < 0 OR progress_pct > 100, 'W_PROGRESS_RANGE', NULL),
        if(budget_php < 0, 'W_NEGATIVE_AMOUNT:budget_php', NULL),
        if(abc_php < 0, 'W_NEGATIVE_AMOUNT:abc_php', NULL),
        if(award_amount_php < 0, 'W_NEGATIVE_AMOUNT:award_amount_php', NULL),
        if(amount_paid < 0, 'W_NEGATIVE_AMOUNT:amount_paid_php', NULL),
        CASE
            WHEN (latitude IS NULL) <> (longitude IS NULL) THEN 'W_COORDINATES_PARTIAL'
            WHEN latitude < 4 OR latitude > 21.5 OR longitude < 116 OR longitude > 127 THEN 'W_COORDINATES_OUTSIDE_PH'
        END,
        if(completion_date < start_date, 'W_DATE_ORDER:completion_date', NULL),
        if(expiry_date < contract_effectivity_date, 'W_DATE_ORDER:expiry_date', NULL)
    ])) AS warning_code
FROM typed_rows
