SELECT tag, row_number() OVER (PARTITION BY tag
                               ORDER BY sum(a.score) DESC, a.owner_user_id)::INT AS place,
       a.owner_user_id AS user_id, count(*) AS num_answers, sum(a.score)::BIGINT AS total_score
FROM tagged q JOIN answers a ON a.parent_id = q.id
WHERE a.owner_user_id IS NOT NULL AND a.score IS NOT NULL
GROUP BY tag, a.owner_user_id QUALIFY place <= 10
