WITH bids AS (
    SELECT run_id, contract_id, generate_subscripts(bidders, 1) AS place, len(bidders) AS bids, unnest(bidders) AS bid
    FROM raw_contracts
)
SELECT
    run_id, nullif(trim(contract_id, $white_space), '') AS contract_id, place::INT AS bidder_position,
    bids::INT AS bidder_count, nullif(trim(bid.name, $white_space), '') AS bidder_name,
    nullif(trim(bid.registration_id, $white_space), '') AS registration_id, bid.is_winner AS is_winner
FROM bids
