-- uses: judged_rows
WITH items AS (
    SELECT
        run_id, 'total' AS section,
        unnest([
            'rows_in', 'rows_staged', 'rows_quarantined', 'contractor_member_rows', 'joint_ventures',
            'members_with_revoked_marker'
        ]) AS item,
        unnest([1, staged, 1 - staged, staged * contractor_count, staged * is_joint_venture::INT, staged * revoked])
            AS n
    FROM (SELECT *, (error_codes IS NULL)::INT AS staged FROM judged_rows)
    UNION ALL
    SELECT run_id, 'quarantine', unnest(string_split(error_codes, '|')), 1 FROM judged_rows
    UNION ALL
    SELECT run_id, 'warning', unnest(string_split(warning_codes, '|')), 1 FROM judged_rows WHERE error_codes IS NULL
    UNION ALL
    SELECT run_id, 'status', coalesce(status, 'Missing'), 1 FROM judged_rows WHERE error_codes IS NULL
)
SELECT run_id, section, item, sum(n)::BIGINT AS n FROM items GROUP BY ALL
