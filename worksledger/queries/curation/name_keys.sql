-- uses: official_regions
-- The normalised form and the keys of every region name, contract label and census label.
WITH labels AS (
    SELECT region_name AS label FROM official_regions
    UNION SELECT region FROM staged_contracts WHERE region IS NOT NULL
    UNION SELECT trim(ltrim(trim(geo_label, $white_space), '.'), $white_space) FROM census_cells
)
SELECT
    label, trim(regexp_replace(upper(label), '[' || $white_space || ']+', ' ', 'g')) AS normalised,
    list_distinct(list_transform(
        [regexp_extract(normalised, '\bREGION [IVX]+(-[AB])?\b'), regexp_replace(normalised, '\([^)]*\)', ' ', 'g')]
        || regexp_extract_all(normalised, '\(([^)]*)\)', 1),
        lambda part: nullif(trim(regexp_replace(part, ' +', ' ', 'g')), '')
    )) AS keys
FROM labels
