WITH recent AS (SELECT * FROM scored_posts WHERE file_year = 2021),
uses AS (SELECT * FROM tag_uses SEMI JOIN recent USING (id))
SELECT 'post_counts_by_user' AS gold_table, owner_user_id AS id, NULL::VARCHAR AS label,
       count(*) FILTER (post_type_id = 1) AS n1, count(*) FILTER (post_type_id = 2) AS n2,
       count(*) AS n3
FROM recent GROUP BY owner_user_id
UNION ALL (
    SELECT 'top_tags', NULL, tag, count(*), NULL, NULL
    FROM uses GROUP BY tag HAVING count(*) >= 5 ORDER BY count(*) DESC, tag LIMIT 1000)
UNION ALL
SELECT 'user_engagement', id, NULL, coalesce(p.n, 0), coalesce(v.n, 0), NULL
FROM (SELECT owner_user_id AS id, count(*) AS n FROM recent GROUP BY 1) p
FULL JOIN (SELECT user_id AS id, count(*) AS n FROM updown GROUP BY 1) v USING (id)
UNION ALL
SELECT 'trending_topics_by_month', month(creation_date), tag, count(*), sum(score)::BIGINT, NULL
FROM uses WHERE creation_date IS NOT NULL GROUP BY 2, 3 HAVING count(*) >= 3
