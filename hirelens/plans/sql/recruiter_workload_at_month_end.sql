WITH ends AS (
    SELECT last_day(CAST(m AS DATE)) AS month_end
    FROM range(TIMESTAMP '2025-10-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH) AS t(m)
), everyone AS (
    SELECT recruiter_id FROM recruiters UNION SELECT recruiter_id FROM vacancies
), latest AS (
    SELECT month_end, vacancy_id, arg_max(coalesce(lower(trim(status, ' ')), ''), (changed_on, change_id)) AS status
    FROM ends JOIN vacancy_status_changes ON changed_on <= month_end
    GROUP BY month_end, vacancy_id
), opened AS (
    SELECT month_end, recruiter_id, count(DISTINCT v.vacancy_id) AS n
    FROM ends JOIN vacancies v ON opened_date <= month_end
    LEFT JOIN latest l USING (month_end, vacancy_id)
    WHERE coalesce(l.status, '') NOT IN ('filled', 'cancelled')
    GROUP BY month_end, recruiter_id
)
SELECT e.month_end, p.recruiter_id, CAST(coalesce(o.n, 0) AS BIGINT) AS open_vacancies
FROM ends e CROSS JOIN everyone p
LEFT JOIN opened o ON o.month_end = e.month_end AND o.recruiter_id IS NOT DISTINCT FROM p.recruiter_id
