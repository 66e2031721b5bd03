SELECT
    contract_id, member_position, contractor_name, contractor_source_id,
    CASE
        WHEN raw_run_id IS NULL THEN 'orphan'
        WHEN progress_pct < 0 OR progress_pct > 100 THEN 'parent_quarantined'
        ELSE 'curated'
    END AS disposition,
    if(disposition = 'orphan', 'Q_ORPHAN_CONTRACT_ID', NULL) AS error_codes
FROM staged_members LEFT JOIN staged_contracts USING (contract_id)
