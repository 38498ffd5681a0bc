WITH RECURSIVE links AS (
    SELECT post_id AS a, related_post_id AS b FROM postlinks WHERE link_type_id = 3 AND a <> b),
neighbours AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(post_id, other) AS (
    SELECT a, a FROM neighbours GROUP BY a HAVING a < min(b)
    UNION SELECT b, other FROM reach JOIN neighbours ON a = post_id WHERE other < b)
SELECT post_id, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reach GROUP BY post_id
