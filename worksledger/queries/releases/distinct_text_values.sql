WITH texts AS (
    SELECT
        run_id,
        if(typeof(COLUMNS(* EXCLUDE (run_id))) = 'VARCHAR', coalesce(COLUMNS(* EXCLUDE (run_id))::VARCHAR, ''), NULL)
    FROM raw_contracts
)
SELECT
    coalesce(run_id, '*') AS run_id, column_name, count(nullif(trim(text, $white_space), '')) AS filled_values,
    count(DISTINCT nullif(trim(text, $white_space), '')) AS distinct_values
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (run_id)) INTO NAME column_name VALUE text)
GROUP BY column_name, ROLLUP (run_id)
