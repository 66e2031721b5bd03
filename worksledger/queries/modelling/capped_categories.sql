-- uses: ongoing_contracts
WITH seen AS (
    SELECT contract_id, unnest(['category', 'region']) AS feature, unnest([category, region]) AS value
    FROM ongoing_contracts
),
frequent AS (
    SELECT feature, value
    FROM seen
    GROUP BY feature, value
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value DESC) <= 9
),
slots AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS slot FROM frequent
)
SELECT contract_id, feature, if(slot IS NULL, '__infrequent__', value) AS encoded_value, coalesce(slot, 9)::INT AS slot
FROM seen LEFT JOIN slots USING (feature, value)
