WITH RECURSIVE pointers AS (
    SELECT post_id, related_post_id AS target_id FROM postlinks
    WHERE link_type_id = 3 AND post_id <> related_post_id
    QUALIFY row_number() OVER (PARTITION BY post_id
                               ORDER BY creation_date DESC NULLS LAST, id DESC) = 1),
rooted(post_id, root_id, hops) AS (
    SELECT post_id, target_id, 1 FROM pointers WHERE target_id NOT IN (SELECT post_id FROM pointers)
    UNION ALL
    SELECT p.post_id, root_id, hops + 1 FROM pointers p JOIN rooted r ON r.post_id = p.target_id)
SELECT post_id, target_id, root_id, hops FROM pointers LEFT JOIN rooted USING (post_id)
