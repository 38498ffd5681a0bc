WITH cutoffs(is_old, cutoff) AS (
    VALUES (true, TIMESTAMP '2021-10-01'), (false, TIMESTAMP 'infinity')),
counted_posts AS (
    SELECT * FROM cutoffs JOIN raw_posts ON exported_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY is_old, id ORDER BY exported_at DESC) = 1
        AND file_year = 2021 AND score IS NOT NULL AND owner_user_id IS NOT NULL),
counted_votes AS (
    SELECT * FROM cutoffs JOIN raw_votes ON exported_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY is_old, id ORDER BY exported_at DESC) = 1
        AND post_id IS NOT NULL AND vote_type_id IN (2, 3)),
uses AS (
    SELECT *, unnest(tag_list) AS tag FROM counted_posts JOIN tag_lists USING (tags)
    WHERE post_type_id = 1),
gold AS (
    SELECT is_old, 'post_counts_by_user' AS gold_table, owner_user_id AS id, NULL::VARCHAR AS label,
           count(*) FILTER (post_type_id = 1) AS n1, count(*) FILTER (post_type_id = 2) AS n2,
           count(*) AS n3
    FROM counted_posts GROUP BY is_old, owner_user_id
    UNION ALL
    SELECT is_old, 'top_tags', NULL, tag, count(*), NULL, NULL
    FROM uses GROUP BY is_old, tag HAVING count(*) >= 5
    QUALIFY row_number() OVER (PARTITION BY is_old ORDER BY count(*) DESC, tag) <= 1000
    UNION ALL
    SELECT is_old, 'user_engagement', user_id, NULL, count(*) FILTER (is_post),
           count(*) FILTER (NOT is_post), NULL
    FROM (SELECT is_old, owner_user_id AS user_id, true AS is_post FROM counted_posts
          UNION ALL SELECT is_old, user_id, false FROM counted_votes)
    GROUP BY is_old, user_id
    UNION ALL
    SELECT is_old, 'trending_topics_by_month', month(creation_date), tag, count(*),
           sum(score)::BIGINT, NULL
    FROM uses WHERE creation_date IS NOT NULL GROUP BY 1, 3, 4 HAVING count(*) >= 3)
SELECT * EXCLUDE (is_old) FROM gold
QUALIFY bool_and(is_old) OVER (PARTITION BY gold_table, id, label)
