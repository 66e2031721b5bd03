-- uses: contract_metrics
SELECT
    unnest(if(month(start_date) = 5, ['start_year=2023/start_month=5', 'start_year=2023'], ['start_year=2023']))
        AS slice_path,
    contract_id, year(start_date)::INT AS start_year, month(start_date)::INT AS start_month, start_date,
    status_name, project_cost
FROM contract_metrics
WHERE year(start_date) = 2023
