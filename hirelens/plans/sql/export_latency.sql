WITH f AS (
    SELECT source_file, count(*) AS n, min(extracted_at) AS first_at, max(extracted_at) AS last_at
    FROM vacancies_raw GROUP BY source_file
)
SELECT source_file, TRY_CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS export_day,
       CAST(n AS BIGINT) AS rows, first_at AS first_delivered_at, last_at AS last_delivered_at,
       CAST(CAST(first_at AS DATE) - TRY_CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS INTEGER)
           AS delivery_delay_days
FROM f ORDER BY source_file
