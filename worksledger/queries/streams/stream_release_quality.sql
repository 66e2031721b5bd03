-- uses: judged_rows
SELECT
    run_id, count(*) AS rows_in, count(*) FILTER (error_codes LIKE '%Q_MISSING%') AS missing_id_rows,
    count(*) FILTER (error_codes LIKE '%Q_DUPLICATE%') AS duplicate_id_rows,
    count(*) FILTER (error_codes LIKE '%Q_BAD%') AS unparseable_rows,
    count(error_codes) AS rows_quarantined, count(*) - count(error_codes) AS rows_usable
FROM judged_rows
GROUP BY run_id
