SELECT (3 - bit_count(grouping(year, month, post_type_id)))::INT AS depth,
       year, month, post_type_id, count(*) AS num_posts,
       count(DISTINCT owner_user_id) AS num_authors, coalesce(sum(score), 0)::BIGINT AS total_score
FROM (SELECT *, year(creation_date)::INT AS year, month(creation_date)::INT AS month FROM posts)
GROUP BY ROLLUP (year, month, post_type_id)
