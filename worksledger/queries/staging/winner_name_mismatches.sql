-- uses: typed_rows
SELECT run_id, published_id AS contract_id, winner_names, rebuilt_names
FROM typed_rows
WHERE winner_names <> rebuilt_names
