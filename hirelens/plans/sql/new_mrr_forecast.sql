WITH cancelled AS (
    SELECT v.vacancy_id, v.opened_date, max(changed_on) AS cancelled_on
    FROM (SELECT DISTINCT vacancy_id, opened_date FROM vacancies) v
    JOIN vacancy_status_changes c ON c.vacancy_id = v.vacancy_id AND c.changed_on BETWEEN v.opened_date AND DATE '2026-06-30'
    WHERE lower(trim(c.status, ' ')) = 'cancelled' GROUP BY ALL
), watched AS (
    SELECT department, v.opened_date, filled_date, coalesce(status = 'Filled', false) AS placed,
           placed AND filled_date <= DATE '2026-06-30' AS is_filled,
           coalesce(status = 'Cancelled', false) AND cancelled_on IS NOT NULL AS is_cancelled,
           CASE WHEN is_filled THEN filled_date WHEN is_cancelled THEN cancelled_on ELSE DATE '2026-06-30' END - v.opened_date AS days_open
    FROM vacancies v LEFT JOIN cancelled c ON v.vacancy_id = c.vacancy_id AND v.opened_date = c.opened_date
    WHERE v.opened_date <= DATE '2026-06-30' AND (status IS DISTINCT FROM 'Filled' OR filled_date >= v.opened_date)
), risk AS (
    SELECT department, days_open, sum(count(*)) OVER (PARTITION BY department ORDER BY days_open DESC) AS at_risk,
           count(*) FILTER (WHERE is_filled) AS filled
    FROM watched GROUP BY department, days_open
), curve AS (
    SELECT department, days_open, product(1 - filled / at_risk) OVER (PARTITION BY department ORDER BY days_open) AS unfilled FROM risk
), months AS (
    SELECT CAST(m AS DATE) AS month, CAST(m AS DATE) - DATE '2026-07-01' AS a, last_day(CAST(m AS DATE)) - DATE '2026-06-30' AS b
    FROM range(TIMESTAMP '2026-07-01', TIMESTAMP '2026-10-01', INTERVAL 1 MONTH) AS t(m)
), waiting AS (
    SELECT department, days_open, month, a, b, count(*) AS n,
           count(*) FILTER (WHERE placed AND date_trunc('month', filled_date) = month) AS came
    FROM watched CROSS JOIN months WHERE NOT is_filled AND NOT is_cancelled GROUP BY ALL
), points AS (
    SELECT w.department, w.days_open, w.month, any_value(n) AS n, any_value(came) AS came,
           coalesce(min(unfilled) FILTER (WHERE c.days_open <= w.days_open), 1) AS now,
           coalesce(min(unfilled) FILTER (WHERE c.days_open <= w.days_open + a), 1) AS start,
           coalesce(min(unfilled) FILTER (WHERE c.days_open <= w.days_open + b), 1) AS stop
    FROM waiting w LEFT JOIN curve c ON c.department IS NOT DISTINCT FROM w.department GROUP BY ALL
), forecast AS (
    SELECT department, month, sum(n) AS n, sum(n * (start - stop) / now) AS fills, sum(came) AS came FROM points GROUP BY department, month
), fees AS (
    SELECT department, avg(CAST(monthly_fee_usd AS DOUBLE)) AS fee FROM vacancies
    WHERE status = 'Filled' AND filled_date <= DATE '2026-06-30' GROUP BY department
)
SELECT f.department, month, CAST(n AS BIGINT) AS open_vacancies, fills AS expected_fills, fills * fee AS expected_mrr_usd, CAST(came AS BIGINT) AS actual_fills
FROM forecast f LEFT JOIN fees ON fees.department IS NOT DISTINCT FROM f.department
