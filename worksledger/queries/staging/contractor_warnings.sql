-- uses: contractor_findings
SELECT * EXCLUDE (row_id) FROM contractor_findings
