SELECT id AS post_id, score, coalesce(upvotes - downvotes, 0) AS net_votes,
       score - net_votes AS difference
FROM posts LEFT JOIN vote_counts ON vote_counts.post_id = id
WHERE score <> net_votes
