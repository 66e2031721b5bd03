WITH classified AS (
    SELECT
        infra_year,
        CASE
            WHEN budget_php IS NULL THEN 'none'
            WHEN budget_php = abc_php AND budget_php = award_amount_php THEN 'both'
            WHEN budget_php = abc_php THEN 'approved'
            WHEN budget_php = award_amount_php THEN 'award'
            ELSE 'neither'
        END AS basis
    FROM staged_contracts
)
SELECT
    infra_year, count(*) AS contracts, count(*) FILTER (basis = 'none') AS no_budget,
    count(*) FILTER (basis = 'both') AS equals_both, count(*) FILTER (basis = 'approved') AS equals_abc_only,
    count(*) FILTER (basis = 'award') AS equals_award_only, count(*) FILTER (basis = 'neither') AS equals_neither
FROM classified
GROUP BY infra_year
