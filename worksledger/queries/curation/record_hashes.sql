-- uses: curated_rows
SELECT contract_id, record_hash FROM curated_rows
