-- The award percentage is worked out in whole ten-thousandths, so that ties are seen exactly.
WITH divided AS (
    SELECT
        *, (abs(award_amount_php)::DECIMAL(38, 2) * 100)::HUGEINT * 1000000 AS dividend,
        if(abc_php > 0, (abc_php::DECIMAL(38, 2) * 100)::HUGEINT, NULL) AS divisor,
        dividend // divisor AS units, 2 * (dividend % divisor) + units % 2 > divisor AS is_nearer_above
    FROM staged_contracts
    WHERE progress_pct IS NULL OR progress_pct BETWEEN 0 AND 100
)
SELECT
    * EXCLUDE (dividend, divisor, units, is_nearer_above)
        RENAME (status AS status_name, budget_php AS project_cost, progress_pct AS physical_accomplishment),
    abc_php::DECIMAL(19, 2) - award_amount_php AS award_savings_php,
    ((sign(award_amount_php) * (units + is_nearer_above::INT))::DECIMAL(30, 0) * 0.0001)::DECIMAL(26, 4)
        AS award_to_abc_pct,
    coalesce(status = 'On-Going' AND expiry_date < DATE '2026-01-22' AND progress_pct < 100, false) AS is_delayed
FROM divided
