-- uses: published_numbers
SELECT * EXCLUDE (row_id) FROM published_numbers
