-- uses: ongoing_contracts
SELECT
    contract_id, is_delayed, ln(1 + if(project_cost < 0, 0, project_cost::DOUBLE)) AS log_project_cost,
    ln(1 + if(abc_php < 0, 0, abc_php::DOUBLE)) AS log_abc_php, award_to_abc_pct::DOUBLE AS award_to_abc_pct,
    bidder_count::DOUBLE AS bidder_count, contractor_count::DOUBLE AS contractor_count,
    is_joint_venture::DOUBLE AS is_joint_venture, infra_year::DOUBLE AS infra_year, category, region
FROM ongoing_contracts
