-- uses: contract_metrics
SELECT
    coalesce(
        strftime(start_date, 'start_year=%Y/start_month=%-m'),
        'start_year=__HIVE_DEFAULT_PARTITION__/start_month=__HIVE_DEFAULT_PARTITION__'
    ) AS partition_path,
    year(start_date)::INT AS start_year, month(start_date)::INT AS start_month, count(*) AS row_count,
    min(contract_id) AS first_contract_id, max(contract_id) AS last_contract_id
FROM contract_metrics
GROUP BY ALL
