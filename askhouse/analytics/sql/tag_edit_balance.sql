WITH states AS (
    SELECT post_id, creation_date, id,
           list_distinct([trim(piece, ' ') FOR piece IN split(replace(text, '>', ''), '<')]) AS now
    FROM posthistory
    WHERE post_history_type_id IN (3, 6)
      AND post_id IS NOT NULL AND creation_date IS NOT NULL AND text IS NOT NULL),
steps AS (
    SELECT *, lag(now) OVER (PARTITION BY post_id ORDER BY creation_date, id) AS past
    FROM states QUALIFY past IS NOT NULL),
changes AS (
    SELECT post_id, true AS added, unnest([t FOR t IN now IF NOT list_contains(past, t)]) AS tag
    FROM steps
    UNION ALL
    SELECT post_id, false, unnest([t FOR t IN past IF NOT list_contains(now, t)]) FROM steps)
SELECT tag, count(*) FILTER (added) AS times_added, count(*) FILTER (NOT added) AS times_removed,
       count(DISTINCT post_id) AS num_posts
FROM changes WHERE length(tag) >= 2 GROUP BY tag
