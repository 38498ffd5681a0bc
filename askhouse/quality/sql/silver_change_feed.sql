WITH early AS (
    SELECT * FROM raw_posts WHERE exported_at < '2021-01-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1),
cells AS (
    SELECT * FROM (
        SELECT id, COLUMNS(* EXCLUDE (id, exported_at))::VARCHAR
        FROM (SELECT * FROM early UNION ALL SELECT * FROM posts))
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id))))),
updates AS (
    SELECT id, string_agg(name, ',' ORDER BY name) AS changed_columns
    FROM (SELECT id, name FROM (SELECT DISTINCT * FROM cells) GROUP BY ALL HAVING count(*) > 1)
    GROUP BY id)
SELECT id, 'update' AS change, changed_columns, exported_at FROM posts JOIN updates USING (id)
UNION ALL SELECT id, 'insert', NULL, exported_at FROM posts ANTI JOIN early USING (id)
