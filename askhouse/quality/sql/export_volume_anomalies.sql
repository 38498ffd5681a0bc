WITH delivered AS (
    SELECT 'posts' AS table_name, exported_at FROM raw_posts
    UNION ALL SELECT 'votes', exported_at FROM raw_votes
    UNION ALL SELECT 'comments', exported_at FROM raw_comments
    UNION ALL SELECT 'posthistory', exported_at FROM raw_posthistory
    UNION ALL SELECT 'users', exported_at FROM raw_users
    UNION ALL SELECT 'badges', exported_at FROM raw_badges
    UNION ALL SELECT 'postlinks', exported_at FROM raw_postlinks),
counts AS (
    SELECT table_name, exported_at::DATE AS export_day, count(*) AS n FROM delivered GROUP BY 1, 2),
calendar AS (
    SELECT table_name,
           unnest(generate_series(min(export_day), max(export_day), INTERVAL 1 DAY))::DATE AS night
    FROM counts GROUP BY table_name),
nights AS (
    SELECT c.table_name, night AS export_day, coalesce(n, 0) AS num_rows,
           median(coalesce(n, 0)) OVER (PARTITION BY c.table_name ORDER BY night
                                        ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual_rows
    FROM calendar c LEFT JOIN counts ON counts.table_name = c.table_name AND export_day = night)
SELECT *, CASE WHEN num_rows = 0 THEN 'missing' WHEN num_rows * 3 < usual_rows THEN 'thin'
               WHEN num_rows > usual_rows * 3 THEN 'surge' END AS finding
FROM nights WHERE finding IS NOT NULL AND abs(num_rows - usual_rows) > 4 * sqrt(usual_rows + 1)
