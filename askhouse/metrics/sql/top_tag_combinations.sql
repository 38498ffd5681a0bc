SELECT tags AS tag, count(*) AS num_questions
FROM scored_posts WHERE file_year >= 2020 AND post_type_id = 1 AND tags <> ''
GROUP BY tags HAVING count(*) >= 5 ORDER BY num_questions DESC, tag LIMIT 1000
