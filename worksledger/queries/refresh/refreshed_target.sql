-- uses: refreshed_rows
SELECT contract_id, project_cost, physical_accomplishment, start_date, infra_year, is_delayed, status_name
FROM refreshed_rows
WHERE is_loadable AND run_id = (SELECT max(run_id) FROM raw_contracts)
