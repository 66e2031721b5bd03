-- uses: published_rows
WITH cells AS (
    SELECT row_id, run_id, contract_id, column_name, raw_text, trim(raw_text, $white_space) AS text
    FROM published_rows UNPIVOT (
        raw_text FOR column_name IN (
            start_date, completion_date, contract_effectivity_date, expiry_date, advertisement_date,
            bid_submission_deadline, date_of_award, latest_image_date, livestream_detected_at
        )
    )
    WHERE text <> ''
),
moments AS (
    SELECT
        *,
        regexp_extract(
            regexp_replace(text, '^(\d{4})(\d\d)(\d\d)', '\1-\2-\3'),
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(?:(:[0-5]\d)(?:(\.\d{1,6})\d*)?)?'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
            ['day', 'clock', 'seconds', 'fraction', 'sign', 'hours', 'minutes']
        ) AS iso,
        try_cast(
            iso['day'] || ' ' || coalesce(nullif(iso['clock'], ''), '00:00')
            || coalesce(nullif(iso['seconds'], ''), ':00')
            || iso['fraction'] AS TIMESTAMP
        ) - to_minutes(
            if(iso['sign'] = '-', -1, 1)
            * coalesce(try_cast(iso['hours'] AS INT) * 60 + try_cast(iso['minutes'] AS INT), 0)
        ) AS as_iso,
        if(
            regexp_full_match(upper(text), '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d:[0-5]\d [AP]M'),
            try_strptime(upper(text), '%m/%d/%Y %I:%M:%S %p'), NULL
        ) AS as_month_first,
        coalesce(as_iso, as_month_first) AS moment
    FROM cells
)
SELECT
    row_id, run_id, contract_id, column_name, raw_text,
    if(moment::DATE = DATE '1900-01-01', NULL, moment) AS parsed_at,
    as_month_first IS NOT NULL AS is_alternate,
    coalesce(moment::DATE = DATE '1900-01-01', false) AS is_placeholder,
    moment IS NULL AS is_bad
FROM moments
