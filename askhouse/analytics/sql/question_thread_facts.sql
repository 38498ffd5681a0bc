WITH members AS (
    SELECT id AS question_id, id AS post_id, owner_user_id FROM questions
    UNION ALL SELECT parent_id, id, owner_user_id FROM answers),
remarks AS (SELECT question_id, user_id FROM members JOIN comments USING (post_id)),
ballots AS (SELECT question_id, vote_type_id FROM members JOIN votes USING (post_id)),
people AS (SELECT * FROM remarks UNION SELECT question_id, owner_user_id FROM members)
SELECT id AS question_id,
       (SELECT count(*) FROM answers WHERE parent_id = q.id) AS num_answers,
       (SELECT first(id ORDER BY score DESC NULLS LAST, id) FROM answers WHERE parent_id = q.id)
           AS best_answer_id,
       EXISTS (SELECT 1 FROM answers WHERE parent_id = q.id AND id = q.accepted_answer_id)
           AS has_accepted,
       (SELECT count(*) FROM remarks r WHERE r.question_id = q.id) AS num_comments,
       (SELECT count(*) FROM ballots b WHERE b.question_id = q.id AND vote_type_id = 2) AS upvotes,
       (SELECT count(*) FROM ballots b WHERE b.question_id = q.id AND vote_type_id = 3)
           AS downvotes,
       (SELECT count(user_id) FROM people p WHERE p.question_id = q.id) AS num_participants
FROM questions q
