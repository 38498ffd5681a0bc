WITH RECURSIVE edges AS (
    SELECT DISTINCT post_id AS src, related_post_id AS dst FROM postlinks WHERE src <> dst),
nodes AS (
    SELECT node, sum(leaving) AS out_links, sum(1 - leaving)::BIGINT AS in_links,
           count(*) OVER () AS n
    FROM (SELECT src AS node, 1 AS leaving FROM edges UNION ALL SELECT dst, 0 FROM edges)
    GROUP BY node),
ranks(step, node, value) AS (
    SELECT 0, node, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, node,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(out_links = 0, value, 0)) OVER () / n)
    FROM ranks JOIN nodes USING (node)
    LEFT JOIN (SELECT dst, sum(value / out_links) AS inflow
               FROM ranks JOIN nodes USING (node) JOIN edges ON src = node GROUP BY dst)
        ON dst = node
    WHERE step < 20)
SELECT node AS post_id, in_links, value AS link_rank
FROM ranks JOIN nodes USING (node) WHERE step = 20
