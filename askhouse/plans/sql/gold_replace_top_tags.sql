WITH states AS (
    SELECT * FROM (VALUES ('old', TIMESTAMP '2021-10-01'), ('new', TIMESTAMP 'infinity'))
        AS versions(version, cutoff)
    JOIN raw_posts ON exported_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY version, id ORDER BY exported_at DESC) = 1),
uses AS (
    SELECT version, unnest(tag_list) AS tag FROM states JOIN tag_lists USING (tags)
    WHERE post_type_id = 1 AND file_year = 2021
      AND score IS NOT NULL AND owner_user_id IS NOT NULL),
tops AS (
    SELECT version, tag, count(*) AS n FROM uses GROUP BY version, tag HAVING n >= 5
    QUALIFY row_number() OVER (PARTITION BY version ORDER BY n DESC, tag) <= 1000)
SELECT tag, max(n) FILTER (version = 'old') AS old_count,
       max(n) FILTER (version = 'new') AS new_count,
       CASE WHEN old_count IS NULL THEN 'added' WHEN new_count IS NULL THEN 'removed'
            WHEN old_count = new_count THEN 'same' ELSE 'changed' END AS change
FROM tops GROUP BY tag
