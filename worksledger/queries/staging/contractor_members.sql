-- uses: published_members
SELECT * EXCLUDE (row_id, was_repeated) FROM published_members
