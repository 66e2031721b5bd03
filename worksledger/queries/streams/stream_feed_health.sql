SELECT
    shard_id, date_trunc('hour', logged_at_utc) AS window_start, count(*) AS deliveries,
    count(DISTINCT change_id) AS events, count(DISTINCT change_id) FILTER (is_deleted) AS tombstones,
    count(DISTINCT change_id) FILTER (logged_at_utc > changed_at_utc + INTERVAL 1 HOUR) AS late_events,
    max(epoch_us(logged_at_utc) - epoch_us(changed_at_utc)) / 1000000 AS max_lag_seconds
FROM contract_changes
GROUP BY ALL
