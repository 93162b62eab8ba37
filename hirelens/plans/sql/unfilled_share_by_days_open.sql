WITH watched AS (
    SELECT department, opened_date,
           coalesce(status = 'Filled', false) AND filled_date <= DATE '2026-06-30' AS is_filled,
           CASE WHEN status = 'Filled' THEN least(filled_date, DATE '2026-06-30')
                WHEN status = 'Cancelled' THEN coalesce((
                    SELECT max(changed_on) FROM vacancy_status_changes c
                    WHERE c.vacancy_id = v.vacancy_id AND lower(trim(c.status, ' ')) = 'cancelled'
                      AND c.changed_on BETWEEN v.opened_date AND DATE '2026-06-30'), DATE '2026-06-30')
                ELSE DATE '2026-06-30' END AS until
    FROM vacancies v
    WHERE opened_date <= DATE '2026-06-30' AND (status IS DISTINCT FROM 'Filled' OR filled_date >= opened_date)
), counts AS (
    SELECT department, CAST(until - opened_date AS INTEGER) AS days_open, count(*) AS watched,
           count(*) FILTER (WHERE is_filled) AS filled
    FROM watched GROUP BY ALL
), risk AS (
    SELECT *, sum(watched) OVER (PARTITION BY department ORDER BY days_open DESC) AS at_risk FROM counts
)
SELECT department, days_open, CAST(at_risk AS BIGINT) AS at_risk, CAST(filled AS BIGINT) AS filled,
       100 * product(1 - filled / at_risk) OVER (PARTITION BY department ORDER BY days_open) AS unfilled_pct
FROM risk WHERE filled > 0
