WITH RECURSIVE edges AS (
    SELECT q.owner_user_id AS asker, a.owner_user_id AS answerer, count(*) AS weight
    FROM answers a JOIN questions q ON q.id = a.parent_id WHERE asker <> answerer GROUP BY 1, 2),
arcs AS (
    SELECT 0 AS parity, asker AS src, answerer AS dst, weight FROM edges
    UNION ALL SELECT 1, answerer, asker, weight FROM edges),
scores(step, user_id, value) AS (
    SELECT DISTINCT 0, asker, 1::DOUBLE FROM edges
    UNION ALL
    SELECT step + 1, dst, sum(weight * value) / sum(sum(weight * value)) OVER ()
    FROM scores JOIN arcs ON src = user_id AND parity = step % 2
    WHERE step < 20 GROUP BY step, dst)
SELECT user_id, sum(if(step = 19, value, 0)) AS authority, sum(if(step = 20, value, 0)) AS hub
FROM scores WHERE step >= 19 GROUP BY user_id
