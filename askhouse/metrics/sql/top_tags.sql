SELECT tag, count(*) AS num_questions
FROM tag_uses SEMI JOIN scored_posts USING (id) WHERE file_year = 2021
GROUP BY tag HAVING count(*) >= 5 ORDER BY num_questions DESC, tag LIMIT 1000
