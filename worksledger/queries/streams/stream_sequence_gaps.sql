SELECT
    shard_id, lag(shard_offset) OVER (PARTITION BY shard_id ORDER BY shard_offset) + 1 AS gap_start,
    shard_offset - 1 AS gap_end, gap_end - gap_start + 1 AS missing_events
FROM contract_changes
QUALIFY missing_events > 0
