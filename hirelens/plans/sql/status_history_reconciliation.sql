WITH last AS (
    SELECT vacancy_id, arg_max(status, (changed_on, change_id)) AS last_status, max(changed_on) AS last_changed_on
    FROM vacancy_status_changes GROUP BY vacancy_id
), both_sides AS (
    SELECT coalesce(v.vacancy_id, l.vacancy_id) AS vacancy_id, v.status, v.filled_date, l.last_status, l.last_changed_on,
           v.vacancy_id IS NOT NULL AS stored, l.vacancy_id IS NOT NULL AS known,
           lower(trim(v.status, ' ')) AS now, lower(trim(l.last_status, ' ')) AS before
    FROM (SELECT * FROM vacancies WHERE vacancy_id IS NOT NULL) v FULL JOIN last l ON v.vacancy_id = l.vacancy_id
)
SELECT vacancy_id, status, filled_date, last_status, last_changed_on,
       list_filter([
           CASE WHEN NOT known THEN 'no history' END,
           CASE WHEN NOT stored THEN 'no vacancy' END,
           CASE WHEN stored AND known AND now IS DISTINCT FROM before THEN 'status differs' END,
           CASE WHEN now = 'filled' AND before = 'filled' AND filled_date IS DISTINCT FROM last_changed_on THEN 'fill date differs' END
       ], lambda x: x IS NOT NULL) AS findings
FROM both_sides
WHERE len(findings) > 0
