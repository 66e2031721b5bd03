SELECT run_id, contract_id, count(*) AS copies, count(DISTINCT trimmed) AS versions
FROM (SELECT * REPLACE (trim(contract_id, $white_space) AS contract_id) FROM raw_contracts) AS trimmed
WHERE contract_id <> ''
GROUP BY run_id, contract_id
HAVING count(*) > 1
