SELECT id,
    (SELECT count(*) FROM scored_posts WHERE owner_user_id = u.id AND file_year >= 2020)
        AS total_posts,
    (SELECT count(post_id) FROM comments WHERE user_id = u.id) AS total_comments,
    (SELECT count(*) FROM updown WHERE user_id = u.id) AS total_votes,
    (SELECT count(name) FROM badges WHERE user_id = u.id) AS total_badges
FROM reputable u
