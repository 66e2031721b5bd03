-- uses: stream_landed_pages
WITH published AS (
    SELECT nullif(trim(contract_id, $white_space), '') AS id, status, budget
    FROM raw_contracts
    WHERE run_id = (SELECT max(run_id) FROM raw_contracts)
    QUALIFY count(id) OVER (PARTITION BY id) = 1
),
sides AS (
    SELECT
        id, contract_id,
        nullif(trim(published.status, $white_space), '') AS release_status,
        nullif(trim(listed.status, $white_space), '') AS listing_status,
        if(isnan(published.budget), NULL, published.budget) AS release_budget, listed.budget AS listing_budget
    FROM published FULL JOIN stream_landed_pages AS listed ON id = contract_id
)
SELECT
    coalesce(id, contract_id) AS contract_id,
    CASE
        WHEN id IS NULL THEN 'listing_only'
        WHEN sides.contract_id IS NULL THEN 'release_only'
        WHEN release_status IS DISTINCT FROM listing_status THEN 'status_differs'
        WHEN (release_budget IS NULL) <> (listing_budget IS NULL) THEN 'budget_differs'
        WHEN abs(release_budget - listing_budget) > 0.005 THEN 'budget_differs'
        ELSE 'agrees'
    END AS finding,
    * EXCLUDE (id, contract_id)
FROM sides
