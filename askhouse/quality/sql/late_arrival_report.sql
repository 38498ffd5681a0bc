WITH delivered AS (
    SELECT 'posts' AS table_name, id, file_year, creation_date, exported_at FROM raw_posts
    UNION ALL SELECT 'votes', id, file_year, creation_date, exported_at FROM raw_votes
    UNION ALL SELECT 'comments', id, file_year, creation_date, exported_at FROM raw_comments
    UNION ALL SELECT 'posthistory', id, file_year, creation_date, exported_at FROM raw_posthistory),
records AS (
    SELECT *, (min(exported_at) OVER record)::DATE - creation_date::DATE AS delay,
           count(DISTINCT exported_at) OVER record AS exports,
           count(DISTINCT file_year) OVER record AS files
    FROM delivered WINDOW record AS (PARTITION BY table_name, id)
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY exported_at DESC) = 1)
SELECT table_name, file_year, count(*) AS num_records, count(*) FILTER (delay > 1) AS num_late,
       max(delay)::INT AS max_delay_days, count(*) FILTER (exports > 1) AS num_reexported,
       count(*) FILTER (files > 1) AS num_moved,
       count(*) FILTER (year(creation_date) <> file_year) AS num_misfiled
FROM records GROUP BY table_name, file_year
