WITH openings AS (
    SELECT * FROM (SELECT DISTINCT id, exported_at, score, owner_user_id, tags FROM raw_posts)
    WINDOW versions AS (PARTITION BY id ORDER BY exported_at)
    QUALIFY row_number() OVER versions = 1
         OR score IS DISTINCT FROM lag(score) OVER versions
         OR owner_user_id IS DISTINCT FROM lag(owner_user_id) OVER versions
         OR tags IS DISTINCT FROM lag(tags) OVER versions)
SELECT id, (row_number() OVER periods)::INT AS version, score, owner_user_id, tags,
       exported_at AS valid_from, lead(exported_at) OVER periods AS valid_to
FROM openings WINDOW periods AS (PARTITION BY id ORDER BY exported_at)
