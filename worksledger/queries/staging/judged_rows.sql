-- uses: value_findings, contractor_findings, copy_findings
WITH errors AS (
    SELECT row_id, 'Q_MISSING_CONTRACT_ID' AS code FROM typed_rows WHERE contract_id IS NULL
    UNION ALL
    SELECT row_id, 'Q_DUPLICATE_CONTRACT_ID' FROM typed_rows
    QUALIFY count(contract_id) OVER (PARTITION BY run_id, contract_id) > 1
    UNION ALL
    SELECT row_id, if(column_name = 'infra_year', 'Q_BAD_INTEGER:', 'Q_BAD_NUMBER:') || column_name
    FROM published_numbers WHERE is_bad
    UNION ALL
    SELECT row_id, 'Q_BAD_DATE:' || column_name FROM published_moments WHERE is_bad
),
warnings AS (
    SELECT row_id, warning_code AS code FROM value_findings
    UNION ALL SELECT row_id, warning_code FROM contractor_findings
    UNION ALL SELECT row_id, warning_code FROM copy_findings
    UNION ALL SELECT row_id, 'W_DATE_FORMAT_ALT:' || column_name FROM published_moments WHERE is_alternate
    UNION ALL SELECT row_id, 'W_PLACEHOLDER_DATE:' || column_name FROM published_moments WHERE is_placeholder
    UNION ALL SELECT row_id, 'W_BAD_BOOLEAN:verified' FROM published_flags WHERE is_bad
)
SELECT *
FROM typed_rows
LEFT JOIN (SELECT row_id, string_agg(code, '|' ORDER BY code) AS error_codes FROM errors GROUP BY 1) USING (row_id)
LEFT JOIN (SELECT row_id, string_agg(code, '|' ORDER BY code) AS warning_codes FROM warnings GROUP BY 1) USING (row_id)
