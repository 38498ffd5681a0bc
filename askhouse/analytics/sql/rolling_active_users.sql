WITH user_days AS (SELECT DISTINCT user_id, creation_date::DATE AS day FROM activities)
SELECT activity_day, count(DISTINCT user_id) FILTER (day = activity_day) AS users_1d,
       count(DISTINCT user_id) FILTER (day > activity_day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS activity_day FROM user_days)
JOIN user_days ON day BETWEEN activity_day - 27 AND activity_day
GROUP BY activity_day
