-- One row per page. json_tree numbers the values of a document depth first in written order.
WITH RECURSIVE pages AS (
    SELECT source_name, run_id, file_name[15:19]::INT AS page, if(json_valid(content), content, 'null') AS document
    FROM landed_files
    WHERE regexp_full_match(file_name, 'projects/page_[0-9]{5}\.json')
),
nodes AS (
    SELECT source_name, run_id, page, node.id, node.parent, node.type, node.value
    FROM pages, json_tree(document) AS node
    WHERE node.type IN ('OBJECT', 'ARRAY')
),
reached AS (
    SELECT *, 0 AS depth FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT nodes.*, depth + 1
    FROM reached JOIN nodes
        ON (nodes.source_name, nodes.run_id, nodes.page, nodes.parent)
            = (reached.source_name, reached.run_id, reached.page, reached.id)
    WHERE reached.type = 'OBJECT' AND depth < 4
),
offers AS (
    SELECT
        source_name, run_id, page, id,
        json_extract(value, '$[*]') AS items,
        list_filter(
            json_extract(value, ['$.totalPages', '$.total_pages', '$.lastPage']),
            lambda v: json_type(v) LIKE '%BIGINT'
        )[1]::BIGINT AS total_pages,
        list_filter(
            json_extract(value, ['$.totalCount', '$.total_count', '$.total']),
            lambda v: json_type(v) LIKE '%BIGINT'
        )[1]::BIGINT AS total_count,
        list_contains(
            json_extract(value, ['$.data', '$.projects', '$.items', '$.results', '$.records'])::VARCHAR[], '[]'
        ) AS has_empty_list
    FROM reached
)
SELECT
    source_name, run_id, page,
    arg_min(items, id) FILTER (list_bool_and(list_transform(items, lambda v: json_exists(v, '$.contractId'))))
        AS records,
    arg_min(total_pages, id) AS total_pages,
    arg_min(total_count, id) AS total_count,
    coalesce(bool_or(has_empty_list), false) AS has_empty_list
FROM pages LEFT JOIN offers USING (source_name, run_id, page)
GROUP BY ALL
