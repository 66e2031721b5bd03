-- The published rows with a number each, since nothing else identifies them.
SELECT row_number() OVER (ORDER BY raw_contracts::VARCHAR) AS row_id, * FROM raw_contracts
