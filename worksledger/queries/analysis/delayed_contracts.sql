-- uses: contract_metrics
SELECT
    contract_id, region, implementing_office, expiry_date, (DATE '2026-01-22' - expiry_date)::INT AS days_overdue,
    project_cost, physical_accomplishment
FROM contract_metrics
WHERE is_delayed
