SELECT user_id, name, count(*) AS num_badges
FROM badges WHERE user_id IS NOT NULL AND name IS NOT NULL GROUP BY user_id, name
