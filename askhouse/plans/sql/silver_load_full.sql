WITH delivered AS (
    SELECT 'posts' AS table_name, id, file_year::VARCHAR AS year, exported_at FROM raw_posts
    UNION ALL SELECT 'votes', id, file_year::VARCHAR, exported_at FROM raw_votes
    UNION ALL SELECT 'comments', id, file_year::VARCHAR, exported_at FROM raw_comments
    UNION ALL SELECT 'posthistory', id, file_year::VARCHAR, exported_at FROM raw_posthistory
    UNION ALL SELECT 'users', id, 'all', exported_at FROM raw_users
    UNION ALL SELECT 'badges', id, 'all', exported_at FROM raw_badges
    UNION ALL SELECT 'postlinks', id, 'all', exported_at FROM raw_postlinks),
records AS (
    SELECT table_name, arg_max(year, exported_at) AS year,
           min(exported_at) < '2021-01-01' AS early, max(exported_at) >= '2021-01-01' AS late
    FROM delivered GROUP BY table_name, id)
SELECT table_name, year, count(*) AS num_rows, count(*) FILTER (early) AS first_run_rows,
       count(*) FILTER (early AND late) AS updated_rows
FROM records GROUP BY table_name, year
