-- uses: published_rows
WITH parts AS (
    SELECT
        row_id, run_id, contract_id, generate_subscripts(parts, 1) AS place, trim(unnest(parts), $white_space) AS part
    FROM (SELECT *, string_split(trim(contractor, $white_space), ' / ') AS parts FROM published_rows)
),
firms AS (
    SELECT
        *,
        regexp_extract(part, '(?s)^(.*)\((\[REVOKED\])?[\s\pZ]*([0-9]+)\)$', ['rest', 'marker', 'digits']) AS tail,
        if(tail['digits'] = '', part, trim(tail['rest'], $white_space)) AS display_name,
        try_cast(tail['digits'] AS BIGINT) AS contractor_source_id,
        regexp_extract(
            display_name, '(?is)^(.*?)\([\s\pZ]*(?:FORMERLY|FOR\.|PREVIOUS\w*)[\s\pZ]*:?(.*?)\)?$', ['name', 'former']
        ) AS clause
    FROM parts
    WHERE part <> ''
),
kept AS (
    SELECT *, count(*) OVER same > 1 AS was_repeated
    FROM firms
    WINDOW same AS (PARTITION BY row_id, display_name, contractor_source_id)
    QUALIFY place = min(place) OVER same
)
SELECT
    row_id, was_repeated, run_id, contract_id,
    row_number() OVER (PARTITION BY row_id ORDER BY place)::INT AS member_position,
    display_name,
    coalesce(nullif(trim(clause['name'], $white_space), ''), display_name) AS contractor_name,
    nullif(trim(clause['former'], $white_space), '') AS former_name,
    contractor_source_id,
    tail['marker'] <> '' AS has_revoked_marker,
    len(string_split(display_name, '(')) <> len(string_split(display_name, ')')) AS name_truncated
FROM kept
