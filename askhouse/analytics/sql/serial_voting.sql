SELECT user_id AS voter_id, owner_user_id AS author_id, v.creation_date::DATE AS vote_day,
       vote_type_id, count(DISTINCT post_id) AS num_posts, count(*) AS num_votes
FROM updown v JOIN posts p ON p.id = post_id
WHERE user_id IS NOT NULL AND owner_user_id IS NOT NULL AND v.creation_date IS NOT NULL
GROUP BY ALL HAVING num_posts >= 5
