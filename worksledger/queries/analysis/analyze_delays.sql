-- uses: ongoing_contracts
WITH figures AS (
    SELECT
        DATE '2026-01-22' AS as_of, (SELECT count(*) FROM contract_metrics) AS contracts, count(*) AS ongoing,
        count(*) FILTER (is_delayed) AS delayed,
        coalesce(round_even(10000 * delayed / nullif(ongoing, 0), 0) / 100, 0) AS delay_rate_pct,
        median(project_cost::DOUBLE) FILTER (is_delayed) AS median_cost_delayed,
        median(project_cost::DOUBLE) FILTER (NOT is_delayed) AS median_cost_on_schedule,
        round_even(10000 * nullif(median_cost_delayed, 0) / nullif(median_cost_on_schedule, 0), 0) / 10000
            AS median_cost_ratio
    FROM ongoing_contracts
)
SELECT
    *,
    CASE
        WHEN median_cost_ratio >= 1.05 THEN 'higher'
        WHEN median_cost_ratio <= 0.95 THEN 'lower'
        WHEN median_cost_ratio IS NOT NULL THEN 'about the same'
    END AS cost_comparison
FROM figures
