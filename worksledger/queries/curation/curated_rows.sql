-- uses: contract_metrics, label_matches
SELECT
    * EXCLUDE (label, match_status, warning_codes),
    region_code IS NOT NULL AS region_matched,
    nullif(array_to_string(list_sort(list_distinct(list_filter(
        list_append(
            string_split(warning_codes, '|'),
            CASE match_status
                WHEN 'unmatched' THEN 'W_REGION_NOT_IN_PSGC' WHEN 'ambiguous' THEN 'W_REGION_AMBIGUOUS_IN_PSGC'
            END
        ),
        lambda code: code <> ''
    ))), '|'), '') AS warning_codes,
    sha256(array_to_string(list_transform(
        [
            contract_id, contract_name, description, category, infra_type, status_name, procurement_status_code,
            region, region_code, region_name, region_matched::VARCHAR, implementing_office, infra_year::VARCHAR,
            program_name, source_of_funds, funding_instrument
        ]
        || list_transform(
            [
                project_cost::VARCHAR, abc_php::VARCHAR, award_amount_php::VARCHAR, award_savings_php::VARCHAR,
                award_to_abc_pct::VARCHAR, physical_accomplishment::VARCHAR
            ],
            lambda digits: regexp_replace(digits, '(\.\d+?)0+$', '\1')
        )
        || [
            start_date::VARCHAR, completion_date::VARCHAR, contract_effectivity_date::VARCHAR, expiry_date::VARCHAR,
            replace(strftime(date_of_award, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''),
            regexp_replace(latitude::VARCHAR, '(\.\d+?)0+$', '\1'),
            regexp_replace(longitude::VARCHAR, '(\.\d+?)0+$', '\1'),
            contractor_count::VARCHAR, is_joint_venture::VARCHAR, bidder_count::VARCHAR, is_delayed::VARCHAR,
            '2026-01-22', source_name, source_revision
        ],
        lambda text: coalesce(text, '')
    ), chr(31))) AS record_hash
FROM contract_metrics LEFT JOIN label_matches ON label = region
