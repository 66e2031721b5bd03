-- uses: published_numbers, published_moments, published_flags, published_members
WITH numbers AS (
    SELECT row_id, map(list(column_name), list(parsed_value)) AS number FROM published_numbers GROUP BY row_id
),
moments AS (
    SELECT row_id, map(list(column_name), list(parsed_at)) AS moment FROM published_moments GROUP BY row_id
),
members AS (
    SELECT
        row_id, count(*) AS members, count_if(has_revoked_marker) AS revoked, bool_or(was_repeated) AS any_repeated,
        bool_or(contractor_source_id IS NULL) AS any_unnumbered, bool_or(name_truncated) AS any_truncated,
        string_agg(display_name, ', ' ORDER BY regexp_replace(upper(display_name), '[^A-Z0-9]', '', 'g'), display_name)
            AS rebuilt_names
    FROM published_members
    GROUP BY row_id
)
SELECT
    row_id, raw.run_id, raw.contract_id AS published_id,
    nullif(trim(raw.contract_id, $white_space), '') AS contract_id,
    nullif(trim(contract_name, $white_space), '') AS contract_name,
    nullif(trim(status, $white_space), '') AS status,
    nullif(trim(region, $white_space), '') AS region,
    nullif(trim(province, $white_space), '') AS implementing_office,
    nullif(trim(contractor, $white_space), '') AS contractor,
    nullif(trim(winner_names, $white_space), '') AS winner_names,
    number['infra_year']::BIGINT AS infra_year,
    if(isnan(budget), NULL, budget) AS budget_php, number['abc'] AS abc_php, number['award_amount'] AS award_amount_php,
    amount_paid, if(isnan(progress), NULL, progress) AS progress_pct,
    if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude,
    moment['start_date']::DATE AS start_date, moment['completion_date']::DATE AS completion_date,
    moment['contract_effectivity_date']::DATE AS contract_effectivity_date,
    moment['expiry_date']::DATE AS expiry_date, moment['date_of_award'] AS date_of_award,
    is_verified, coalesce(members.members, 0) AS contractor_count, contractor_count > 1 AS is_joint_venture,
    len(bidders) AS bidder_count, coalesce(revoked, 0) AS revoked,
    any_repeated, any_unnumbered, any_truncated, rebuilt_names
FROM published_rows AS raw
JOIN published_flags USING (row_id)
JOIN numbers USING (row_id)
LEFT JOIN moments USING (row_id)
LEFT JOIN members USING (row_id)
