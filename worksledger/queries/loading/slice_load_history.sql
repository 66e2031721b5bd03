SELECT
    load_year, load_month, count(*) AS attempts, count(*) FILTER (status = 'failed') AS failures,
    last(status ORDER BY load_id) AS last_status,
    max(finished_at_utc) FILTER (status = 'success') AS last_success_at_utc,
    sum(records_inserted)::BIGINT AS records_inserted, sum(records_updated)::BIGINT AS records_updated,
    sum(records_quarantined)::BIGINT AS records_quarantined
FROM partition_loads
GROUP BY load_year, load_month
