WITH members AS (
    SELECT id AS user_id, date_trunc('month', creation_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM users WHERE id IS NOT NULL AND creation_date IS NOT NULL)
SELECT cohort_month, date_diff('month', cohort_month, creation_date)::INT AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM members JOIN activities USING (user_id)
WHERE months_since >= 0 GROUP BY cohort_month, months_since, cohort_size
