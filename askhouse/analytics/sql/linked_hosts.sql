WITH pieces AS (
    SELECT id, owner_user_id, unnest(parts[1:-2]) AS before, unnest(parts[2:]) AS after
    FROM (SELECT *, split(body, '="') AS parts FROM posts)),
links AS (
    SELECT id, owner_user_id,
           lower(regexp_extract(after, '^[hH][tT][tT][pP][sS]?://([A-Za-z0-9.-]+)', 1)) AS host
    FROM pieces WHERE regexp_matches(before, '[hH][rR][eE][fF]$'))
SELECT host, count(*) AS num_links, count(DISTINCT id) AS num_posts,
       count(DISTINCT owner_user_id) AS num_authors
FROM links WHERE host <> '' GROUP BY host
