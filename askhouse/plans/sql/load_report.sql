WITH recent AS (SELECT * FROM scored_posts WHERE file_year >= 2020),
named_badges AS (SELECT * FROM badges WHERE user_id IS NOT NULL AND name IS NOT NULL)
SELECT 'posts' AS table_name, 'read' AS stage, count(*) AS num_rows FROM raw_posts
UNION ALL SELECT 'votes', 'read', count(*) FROM raw_votes
UNION ALL SELECT 'comments', 'read', count(*) FROM raw_comments
UNION ALL SELECT 'posthistory', 'read', count(*) FROM raw_posthistory
UNION ALL SELECT 'users', 'read', count(*) FROM raw_users
UNION ALL SELECT 'badges', 'read', count(*) FROM raw_badges
UNION ALL SELECT 'postlinks', 'read', count(*) FROM raw_postlinks
UNION ALL SELECT 'posts', 'deduplicated', count(*) FROM posts
UNION ALL SELECT 'votes', 'deduplicated', count(*) FROM votes
UNION ALL SELECT 'comments', 'deduplicated', count(*) FROM comments
UNION ALL SELECT 'posthistory', 'deduplicated', count(*) FROM posthistory
UNION ALL SELECT 'users', 'deduplicated', count(*) FROM users
UNION ALL SELECT 'badges', 'deduplicated', count(*) FROM badges
UNION ALL SELECT 'postlinks', 'deduplicated', count(*) FROM postlinks
UNION ALL SELECT 'posts', 'filtered', count(*) FROM recent
UNION ALL SELECT 'votes', 'filtered', count(*) FROM updown
UNION ALL SELECT 'comments', 'filtered', count(post_id) FROM comments WHERE user_id IS NOT NULL
UNION ALL SELECT 'users', 'filtered', count(*) FROM reputable
UNION ALL SELECT 'badges', 'filtered', count(*) FROM named_badges
UNION ALL SELECT 'post_counts_by_user', 'result', count(DISTINCT owner_user_id) FROM recent
UNION ALL SELECT 'vote_stats_per_post', 'result', count(*) FROM vote_counts
UNION ALL SELECT 'user_engagement', 'result', count(*) FROM reputable
UNION ALL SELECT 'badges_summary', 'result', count(DISTINCT (user_id, name)) FROM named_badges
UNION ALL SELECT 'top_tags', 'result', least(count(*), 1000) FROM (
    SELECT tags FROM recent WHERE post_type_id = 1 AND tags <> ''
    GROUP BY tags HAVING count(*) >= 5)
