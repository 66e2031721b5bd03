-- uses: published_flags
SELECT * EXCLUDE (row_id) FROM published_flags
