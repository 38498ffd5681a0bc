WITH to_posts AS (
    SELECT 'posts.parent_id' AS reference, parent_id AS value FROM posts
    UNION ALL SELECT 'posts.accepted_answer_id', accepted_answer_id FROM posts
    UNION ALL SELECT 'votes.post_id', post_id FROM votes
    UNION ALL SELECT 'comments.post_id', post_id FROM comments
    UNION ALL SELECT 'posthistory.post_id', post_id FROM posthistory
    UNION ALL SELECT 'postlinks.post_id', post_id FROM postlinks
    UNION ALL SELECT 'postlinks.related_post_id', related_post_id FROM postlinks),
to_users AS (
    SELECT 'posts.owner_user_id' AS reference, owner_user_id AS value FROM posts
    UNION ALL SELECT 'posts.last_editor_user_id', last_editor_user_id FROM posts
    UNION ALL SELECT 'votes.user_id', user_id FROM votes
    UNION ALL SELECT 'comments.user_id', user_id FROM comments
    UNION ALL SELECT 'posthistory.user_id', user_id FROM posthistory
    UNION ALL SELECT 'badges.user_id', user_id FROM badges),
checked AS (
    SELECT reference, value, id FROM to_posts LEFT JOIN posts ON id = value
    UNION ALL SELECT reference, value, id FROM to_users LEFT JOIN users ON id = value),
names AS (
    SELECT unnest(['posts.parent_id', 'posts.accepted_answer_id', 'votes.post_id',
                   'comments.post_id', 'posthistory.post_id', 'postlinks.post_id',
                   'postlinks.related_post_id', 'posts.owner_user_id', 'posts.last_editor_user_id',
                   'votes.user_id', 'comments.user_id', 'posthistory.user_id',
                   'badges.user_id']) AS name)
SELECT name AS reference, count(checked.reference) AS num_rows,
       num_rows - count(value) AS null_refs, count(value) FILTER (id IS NULL) AS orphan_refs,
       count(DISTINCT value) FILTER (id IS NULL) AS missing_ids
FROM names LEFT JOIN checked ON checked.reference = name GROUP BY name
