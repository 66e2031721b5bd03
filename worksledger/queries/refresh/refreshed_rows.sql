-- uses: judged_rows
-- How far each published row gets along the chain.
SELECT
    run_id, contract_id, budget_php AS project_cost, progress_pct AS physical_accomplishment, start_date, infra_year,
    coalesce(status = 'On-Going' AND expiry_date < DATE '2026-01-22' AND progress_pct < 100, false) AS is_delayed,
    status AS status_name,
    error_codes IS NULL AS is_staged,
    is_staged AND coalesce(progress_pct BETWEEN 0 AND 100, true) AS is_curated,
    is_curated AND coalesce(budget_php >= 0, true) AND status IS NOT NULL AS is_loadable
FROM judged_rows
