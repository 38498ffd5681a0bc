SELECT q.file_year::VARCHAR AS year,
       row_number() OVER (PARTITION BY q.file_year
                          ORDER BY coalesce(upvotes - downvotes, 0) DESC, q.id)::INT AS place,
       q.id AS question_id, q.title, u.display_name AS author,
       coalesce(upvotes - downvotes, 0) AS net_votes
FROM questions q
LEFT JOIN vote_counts v ON v.post_id = q.id
LEFT JOIN users u ON u.id = q.owner_user_id
QUALIFY place <= 100
