WITH flags AS (
    SELECT
        run_id,
        COLUMNS(* EXCLUDE (run_id)) IS NULL OR CASE typeof(COLUMNS(* EXCLUDE (run_id)))
            WHEN 'VARCHAR' THEN trim(COLUMNS(* EXCLUDE (run_id))::VARCHAR, $white_space) = ''
            ELSE COLUMNS(* EXCLUDE (run_id))::VARCHAR IN ('nan', '-nan')
        END
    FROM raw_contracts
),
shares AS (
    SELECT run_id, column_name, sum(is_empty::INT) AS empties, count(*) AS total
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (run_id)) INTO NAME column_name VALUE is_empty)
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(shares) OVER (PARTITION BY column_name ORDER BY run_id) AS previous FROM shares
)
SELECT
    run_id, column_name, previous.run_id AS previous_run_id, 100 * empties / total AS empty_pct,
    100 * previous.empties / previous.total AS previous_empty_pct,
    20 * abs(empties * previous.total - previous.empties * total) > total * previous.total AS drifted
FROM compared
WHERE previous IS NOT NULL
