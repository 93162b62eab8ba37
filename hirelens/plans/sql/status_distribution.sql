WITH g AS (SELECT status, count(*) AS n FROM vacancies GROUP BY status),
     t AS (SELECT sum(n) AS total FROM g)
SELECT status, CAST(n AS BIGINT) AS vacancies,
       CAST((2 * 1000 * CAST(n AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 10 AS pct_of_total
FROM g, t ORDER BY vacancies DESC, status NULLS LAST
