-- uses: published_moments
SELECT * EXCLUDE (row_id) FROM published_moments
