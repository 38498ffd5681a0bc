WITH runs(run_time, cutoff) AS (
    VALUES (TIMESTAMP '2020-10-01', TIMESTAMP '2020-10-01'),
           (TIMESTAMP '2022-04-01', TIMESTAMP 'infinity')),
landed AS (
    SELECT 'posts' AS kind, id, exported_at, owner_user_id AS user_id,
           file_year = 2020 AND score IS NOT NULL AS counted
    FROM raw_posts WHERE file_year IN (2019, 2020)
    UNION ALL SELECT 'comments', id, exported_at, user_id, post_id IS NOT NULL
    FROM raw_comments WHERE file_year IN (2019, 2020)
    UNION ALL SELECT 'votes', id, exported_at, user_id,
                     post_id IS NOT NULL AND vote_type_id IN (2, 3)
    FROM raw_votes WHERE file_year IN (2019, 2020)
    UNION ALL SELECT 'badges', id, exported_at, user_id, name IS NOT NULL FROM raw_badges
    UNION ALL SELECT 'users', id, exported_at, id, id IS NOT NULL AND points > 0 FROM reputations),
silver AS (
    SELECT * FROM runs JOIN landed ON exported_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY run_time, kind, id ORDER BY exported_at DESC) = 1),
results AS (
    SELECT run_time, user_id AS id, count(*) FILTER (kind = 'posts') AS total_posts,
           count(*) FILTER (kind = 'comments') AS total_comments,
           count(*) FILTER (kind = 'votes') AS total_votes,
           count(*) FILTER (kind = 'badges') AS total_badges
    FROM silver WHERE counted GROUP BY run_time, user_id HAVING bool_or(kind = 'users'))
SELECT * EXCLUDE (run_time), min(run_time) OVER (PARTITION BY id) AS load_date
FROM results QUALIFY run_time = max(run_time) OVER (PARTITION BY id)
