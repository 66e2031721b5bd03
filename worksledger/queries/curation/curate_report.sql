-- uses: curated_rows, curate_members, region_label_match
SELECT
    (SELECT count(*) FROM staged_contracts) AS rows_in,
    count(*) AS rows_curated,
    (SELECT count(*) FROM staged_contracts WHERE progress_pct NOT BETWEEN 0 AND 100) AS rows_quarantined,
    (SELECT count(*) FROM curate_members WHERE disposition = 'curated') AS member_rows_curated,
    (SELECT count(*) FROM curate_members WHERE disposition = 'orphan') AS member_rows_quarantined,
    count(*) FILTER (region_matched) AS contracts_matched,
    count(*) FILTER (NOT region_matched) AS contracts_not_matched,
    count(*) FILTER (is_delayed) AS delayed_contracts,
    (
        SELECT coalesce(list(region_label ORDER BY region_label), [])
        FROM region_label_match WHERE match_status <> 'matched'
    ) AS unmatched_labels
FROM curated_rows
