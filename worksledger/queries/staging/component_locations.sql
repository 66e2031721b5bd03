WITH parts AS (
    SELECT run_id, contract_id, coordinates, generate_subscripts(components, 1) AS place, unnest(components) AS part
    FROM raw_contracts
),
located AS (
    SELECT
        *,
        list_filter(
            coordinates, lambda p: p.component_id = part.component_id AND isfinite(p.latitude) AND isfinite(p.longitude)
        ) AS own
    FROM parts
)
SELECT
    run_id, contract_id, place::INT AS component_position, part.component_id AS component_id,
    part.work_type AS work_type, coalesce(len(own), 0) AS points, own[1].latitude AS latitude,
    own[1].longitude AS longitude
FROM located
