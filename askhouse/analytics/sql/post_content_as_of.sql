SELECT post_id,
       last(text ORDER BY creation_date, id) FILTER (post_history_type_id IN (1, 4)) AS title,
       last(text ORDER BY creation_date, id) FILTER (post_history_type_id IN (2, 5)) AS body,
       last(text ORDER BY creation_date, id) FILTER (post_history_type_id IN (3, 6)) AS tags,
       max(creation_date) AS last_change
FROM posthistory
WHERE post_id IS NOT NULL AND post_history_type_id BETWEEN 1 AND 6 AND creation_date < '2021-01-01'
GROUP BY post_id
