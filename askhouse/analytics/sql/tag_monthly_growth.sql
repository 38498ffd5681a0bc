WITH counts AS (
    SELECT date_trunc('month', creation_date)::DATE AS month_start, tag, count(*) AS n
    FROM tagged WHERE creation_date IS NOT NULL GROUP BY 1, 2)
SELECT now.month_start, now.tag, now.n AS question_count, coalesce(past.n, 0) AS previous_count,
       (now.n - past.n) / past.n AS growth,
       rank() OVER (PARTITION BY now.month_start ORDER BY now.n DESC)::INT AS month_rank
FROM counts now
LEFT JOIN counts past
    ON past.tag = now.tag AND past.month_start = now.month_start - INTERVAL 1 MONTH
