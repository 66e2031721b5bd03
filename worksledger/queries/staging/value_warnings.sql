-- uses: value_findings
SELECT * EXCLUDE (row_id) FROM value_findings
