SELECT owner_user_id AS id, count(*) FILTER (post_type_id = 1) AS num_questions,
       count(*) FILTER (post_type_id = 2) AS num_answers, count(*) AS total_posts
FROM scored_posts WHERE file_year >= 2020 GROUP BY owner_user_id
