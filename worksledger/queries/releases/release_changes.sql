-- uses: typed_rows
WITH kept AS (
    SELECT * FROM typed_rows QUALIFY count(contract_id) OVER (PARTITION BY run_id, contract_id) = 1
),
steps AS (
    SELECT run_id AS later, lag(run_id) OVER (ORDER BY run_id) AS earlier
    FROM (SELECT DISTINCT run_id FROM raw_contracts)
    QUALIFY earlier IS NOT NULL
),
compared AS (
    SELECT
        later AS run_id, contract_id,
        CASE WHEN old.row_id IS NULL THEN 'added' WHEN new.row_id IS NULL THEN 'dropped' ELSE 'changed' END
            AS change_kind,
        if(change_kind = 'changed', concat_ws(
            '|',
            if(old.budget_php IS DISTINCT FROM new.budget_php, 'budget', NULL),
            if(old.contractor IS DISTINCT FROM new.contractor, 'contractor', NULL),
            if(old.expiry_date IS DISTINCT FROM new.expiry_date, 'expiry_date', NULL),
            if(old.progress_pct IS DISTINCT FROM new.progress_pct, 'progress', NULL),
            if(old.status IS DISTINCT FROM new.status, 'status', NULL)
        ), NULL) AS changed_columns,
        old.status AS old_status, new.status AS new_status
    FROM (SELECT * FROM kept JOIN steps ON run_id = earlier) AS old
    FULL JOIN (SELECT * FROM kept JOIN steps ON run_id = later) AS new USING (later, contract_id)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
