WITH RECURSIVE reached(post_id, hops, solved_id) USING KEY (post_id) AS (
    SELECT id, 0, id FROM questions WHERE accepted_answer_id IS NOT NULL
    UNION ALL
    SELECT l.post_id, min(r.hops) + 1, min(r.solved_id)
    FROM postlinks l JOIN reached r ON r.post_id = l.related_post_id
    WHERE l.post_id NOT IN (SELECT post_id FROM recurring.reached)
    GROUP BY l.post_id)
SELECT * FROM reached WHERE hops > 0
