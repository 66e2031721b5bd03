SELECT contract_id, implementing_office, status, progress_pct, 'Q_PROGRESS_OUT_OF_RANGE' AS error_codes
FROM staged_contracts
WHERE progress_pct < 0 OR progress_pct > 100
