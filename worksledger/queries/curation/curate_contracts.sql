-- uses: curated_rows
SELECT
    contract_id, status_name, region, region_code, region_name, region_matched, project_cost,
    physical_accomplishment, award_savings_php, award_to_abc_pct, is_delayed, warning_codes, record_hash
FROM curated_rows
