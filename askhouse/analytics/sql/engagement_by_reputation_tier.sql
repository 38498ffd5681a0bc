SELECT length(points::VARCHAR)::INT AS tier, count(DISTINCT u.id) AS num_users,
       count(DISTINCT owner_user_id) AS num_authors,
       count(*) FILTER (post_type_id = 1) AS num_questions,
       count(*) FILTER (post_type_id = 2) AS num_answers,
       coalesce(sum(upvotes), 0)::BIGINT AS upvotes_received,
       coalesce(sum(downvotes), 0)::BIGINT AS downvotes_received
FROM reputable u
LEFT JOIN posts p ON owner_user_id = u.id
LEFT JOIN vote_counts ON post_id = p.id
GROUP BY tier
