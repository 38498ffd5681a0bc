SELECT * FROM (
    SELECT 'posts' AS table_name, id,
           CASE WHEN score IS NULL THEN 'no_score'
                WHEN owner_user_id IS NULL THEN 'no_user' END AS reason
    FROM posts
    UNION ALL SELECT 'votes', id,
        CASE WHEN post_id IS NULL THEN 'no_post'
             WHEN coalesce(vote_type_id, 0) NOT IN (2, 3) THEN 'not_up_or_down' END
    FROM votes
    UNION ALL SELECT 'comments', id,
        CASE WHEN post_id IS NULL THEN 'no_post' WHEN user_id IS NULL THEN 'no_user' END
    FROM comments
    UNION ALL SELECT 'badges', id,
        CASE WHEN user_id IS NULL THEN 'no_user' WHEN name IS NULL THEN 'no_name' END
    FROM badges
    UNION ALL SELECT 'users', id,
        CASE WHEN id IS NULL THEN 'no_id' WHEN points IS NULL THEN 'bad_reputation'
             WHEN points = 0 THEN 'zero_reputation' END
    FROM users LEFT JOIN reputations USING (id, exported_at))
WHERE reason IS NOT NULL
