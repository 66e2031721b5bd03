-- uses: copy_findings
SELECT * EXCLUDE (row_id) FROM copy_findings
