-- uses: batch_judged
SELECT contract_id, project_cost, physical_accomplishment, status_name, record_hash, error_codes
FROM batch_judged
WHERE error_codes IS NOT NULL
