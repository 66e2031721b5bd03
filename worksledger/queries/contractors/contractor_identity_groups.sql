-- Each step of the recursion hands a name's least known group key on to the names linked with it.
WITH RECURSIVE mentions AS (
    SELECT
        contractor_source_id, regexp_replace(upper(contractor_name), '[^A-Z0-9]', '', 'g') AS name_key,
        if(name_truncated, NULL, nullif(regexp_replace(upper(former_name), '[^A-Z0-9]', '', 'g'), '')) AS former_key
    FROM staged_members
    WHERE name_key <> ''
),
stated AS (
    SELECT name_key, former_key AS other FROM mentions WHERE former_key IS NOT NULL
    UNION
    SELECT name_key, if(contractor_source_id IS NULL, name_key, min(name_key) OVER (PARTITION BY contractor_source_id))
    FROM mentions
),
links AS (
    SELECT name_key, other FROM stated UNION SELECT other, name_key FROM stated
),
grouped (name_key, group_key) USING KEY (name_key) AS (
    SELECT DISTINCT name_key, name_key FROM links
    UNION ALL
    SELECT other, min(grouped.group_key)
    FROM grouped JOIN links USING (name_key) JOIN recurring.grouped AS known ON known.name_key = other
    WHERE grouped.group_key < known.group_key
    GROUP BY other
)
SELECT name_key, group_key, count(*) OVER (PARTITION BY group_key) AS group_size, coalesce(uses, 0) AS member_rows
FROM grouped LEFT JOIN (SELECT name_key, count(*) AS uses FROM mentions GROUP BY name_key) USING (name_key)
