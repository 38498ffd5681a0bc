WITH waits AS (
    SELECT tag, (SELECT (epoch_us(min(a.creation_date)) - epoch_us(q.creation_date)) / 1e6
                 FROM answers a
                 WHERE a.parent_id = q.id AND a.creation_date >= q.creation_date) AS wait
    FROM tagged q WHERE creation_date IS NOT NULL)
SELECT tag, count(*) AS num_questions, count(wait) AS num_answered,
       quantile_cont(wait, 0.5) AS median_wait, quantile_cont(wait, 0.9) AS p90_wait
FROM waits GROUP BY tag
