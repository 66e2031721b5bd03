WITH counts AS (
    SELECT {'type': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} FROM staged_contracts
)
SELECT
    column_name,
    CASE split_part(found.type, '(', 1)
        WHEN 'VARCHAR' THEN 'text' WHEN 'BIGINT' THEN 'integer' ELSE lower(split_part(found.type, '(', 1))
    END AS type_family,
    found.total AS row_count, found.total - found.filled AS null_count,
    row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS null_rank,
    null_rank <= 10 AND null_count > 0 AS in_top_ten
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE found)
