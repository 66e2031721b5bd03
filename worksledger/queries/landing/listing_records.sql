-- uses: listing_items
SELECT
    source_name, run_id, page, record_position,
    if(json_type(item, '$.contractId') = 'VARCHAR', item ->> '$.contractId', NULL) AS contract_id,
    if(json_type(item, '$.status') = 'VARCHAR', item ->> '$.status', NULL) AS status,
    if(json_type(item, '$.region') = 'VARCHAR', item ->> '$.region', NULL) AS region,
    if(json_type(item, '$.budget') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), item ->> '$.budget', NULL)::DOUBLE AS budget,
    if(json_type(item, '$.progress') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), item ->> '$.progress', NULL)::DOUBLE
        AS progress
FROM listing_items
