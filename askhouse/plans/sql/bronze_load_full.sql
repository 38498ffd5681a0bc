WITH landed AS (
    SELECT 'posts_' || file_year AS dataset, id, exported_at FROM raw_posts
    UNION ALL SELECT 'votes_' || file_year, id, exported_at FROM raw_votes
    UNION ALL SELECT 'comments_' || file_year, id, exported_at FROM raw_comments
    UNION ALL SELECT 'posthistory_' || file_year, id, exported_at FROM raw_posthistory
    UNION ALL SELECT 'users', id, exported_at FROM raw_users
    UNION ALL SELECT 'badges', id, exported_at FROM raw_badges
    UNION ALL SELECT 'postlinks', id, exported_at FROM raw_postlinks),
datasets AS (
    SELECT unnest(['posts_2019', 'posts_2020', 'votes_2019', 'votes_2020', 'comments_2019',
                   'comments_2020', 'posthistory_2019', 'posthistory_2020', 'users', 'badges',
                   'postlinks']) AS dataset)
SELECT dataset, count(exported_at) AS num_rows, count(DISTINCT id) AS num_ids,
       max(exported_at) AS last_export
FROM datasets LEFT JOIN landed USING (dataset) GROUP BY dataset
