-- uses: ongoing_contracts
WITH points AS (
    SELECT is_delayed, log10(greatest(project_cost::DOUBLE, 1)) AS x
    FROM ongoing_contracts
    WHERE project_cost IS NOT NULL
),
ranges AS (
    SELECT
        is_delayed, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high,
        unnest(range(40))::INT AS bin_index
    FROM points
    GROUP BY is_delayed
),
bins AS (
    SELECT
        is_delayed, bin_index, low + bin_index * ((high - low) / 40) AS lower_edge,
        if(bin_index = 39, high, low + (bin_index + 1) * ((high - low) / 40)) AS upper_edge
    FROM ranges
)
SELECT bins.*, count(x) AS contracts
FROM bins LEFT JOIN points
    ON points.is_delayed = bins.is_delayed AND x >= lower_edge AND (x < upper_edge OR bin_index = 39)
GROUP BY ALL
