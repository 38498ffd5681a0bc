WITH versions AS (
    SELECT id, exported_at, list_distinct(tag_list) AS now,
           lag(now) OVER (PARTITION BY id ORDER BY exported_at) AS past
    FROM (SELECT DISTINCT id, exported_at, tags FROM raw_posts WHERE post_type_id = 1)
    LEFT JOIN tag_lists USING (tags)),
steps AS (
    SELECT *, [tag FOR tag IN past IF NOT list_contains(now, tag)] AS dropped,
           [tag FOR tag IN now IF NOT list_contains(past, tag)] AS added
    FROM versions)
SELECT dropped[1] AS old_tag, added[1] AS new_tag, count(DISTINCT id) AS num_questions,
       min(exported_at) AS first_seen, max(exported_at) AS last_seen
FROM steps WHERE len(dropped) = 1 AND len(added) = 1 GROUP BY 1, 2 HAVING num_questions >= 5
