-- uses: judged_rows
SELECT raw.run_id, raw.contract_id, error_codes, abc, award_amount, raw.infra_year, raw.start_date
FROM published_rows AS raw JOIN judged_rows USING (row_id)
WHERE error_codes IS NOT NULL
