-- uses: contract_metrics
WITH listings AS (
    SELECT * FROM staged_members SEMI JOIN contract_metrics USING (contract_id) WHERE contractor_source_id IS NOT NULL
),
names AS (
    SELECT contractor_source_id, contractor_name
    FROM listings
    GROUP BY contractor_source_id, contractor_name
    QUALIFY row_number() OVER (PARTITION BY contractor_source_id ORDER BY count(*) DESC, contractor_name) = 1
),
seats AS (
    SELECT contractor_source_id, contract_id, bool_or(has_revoked_marker) AS is_revoked FROM listings GROUP BY ALL
)
SELECT
    contractor_source_id, contractor_name, count(*) AS contracts, count(*) FILTER (is_joint_venture) AS joint_ventures,
    count(*) FILTER (is_delayed) AS delayed, count(DISTINCT implementing_office) AS offices,
    coalesce(sum(award_amount_php), 0) AS total_award, bool_or(is_revoked) AS has_revoked_marker
FROM seats JOIN names USING (contractor_source_id) JOIN contract_metrics USING (contract_id)
GROUP BY ALL
