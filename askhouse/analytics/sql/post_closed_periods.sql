WITH events AS (
    SELECT *, post_history_type_id = 10 AS closes,
           count(*) FILTER (post_history_type_id = 11) OVER (
               PARTITION BY post_id ORDER BY creation_date, id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reopens_before
    FROM posthistory
    WHERE post_history_type_id IN (10, 11) AND post_id IS NOT NULL AND creation_date IS NOT NULL)
SELECT post_id,
       row_number() OVER (PARTITION BY post_id ORDER BY reopens_before)::INT AS period_no,
       min(creation_date) AS closed_at, first(user_id ORDER BY creation_date, id) AS closed_by,
       max(creation_date) FILTER (NOT closes) AS reopened_at
FROM events GROUP BY post_id, reopens_before HAVING bool_or(closes)
