WITH checks AS (
    SELECT
        run_id, unnest(['id_pattern', 'amount_paid_zero', 'completed_is_100']) AS rule_name,
        unnest([
            regexp_full_match(nullif(trim(contract_id, $white_space), ''), '[0-9]{2}[A-Z0-9]{2}[0-9]{4}'),
            amount_paid = 0,
            if(trim(status, $white_space) = 'Completed', if(isnan(progress), NULL, progress) = 100, NULL)
        ]) AS is_met
    FROM raw_contracts
)
SELECT
    run_id, rule_name, count(is_met) AS rows_checked, count(*) FILTER (NOT is_met) AS violations,
    if(violations > 0, 'WARN', 'PASS') AS status
FROM checks
GROUP BY run_id, rule_name
