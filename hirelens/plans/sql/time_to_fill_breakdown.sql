WITH placed AS (
    SELECT row_number() OVER () AS n, * FROM vacancies WHERE status = 'Filled' AND filled_date >= opened_date
), days AS (
    SELECT n, vacancy_id, CAST(unnest(range(CAST(opened_date AS TIMESTAMP), CAST(filled_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM placed
), held AS (
    SELECT n, day, arg_max(lower(trim(c.status, ' ')), (c.changed_on, c.change_id)) AS status
    FROM days d LEFT JOIN vacancy_status_changes c ON c.vacancy_id = d.vacancy_id AND c.changed_on <= d.day
    GROUP BY n, day
), per_row AS (
    SELECT n, count(*) FILTER (WHERE status = 'on hold') AS on_hold, count(*) FILTER (WHERE status IN ('filled', 'cancelled')) AS closed,
           count(*) FILTER (WHERE coalesce(status, '') NOT IN ('on hold', 'filled', 'cancelled')) AS open
    FROM held GROUP BY n
)
SELECT department, role_title, count(*) AS placements, avg(CAST(filled_date - opened_date AS INTEGER)) AS avg_days_to_fill,
       avg(coalesce(open, 0)) AS avg_open_days, avg(coalesce(on_hold, 0)) AS avg_on_hold_days, avg(coalesce(closed, 0)) AS avg_closed_days
FROM placed LEFT JOIN per_row USING (n)
GROUP BY department, role_title
