WITH
posts AS (
    SELECT * FROM raw_posts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1),
votes AS (
    SELECT * FROM raw_votes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1),
comments AS (
    SELECT * FROM raw_comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1),
posthistory AS (
    SELECT * FROM raw_posthistory
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1),
users AS (
    SELECT * FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1),
badges AS (
    SELECT * FROM raw_badges
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1),
postlinks AS (
    SELECT * FROM raw_postlinks
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1),
tag_lists AS (
    SELECT tags, [tag FOR tag IN [trim(piece, ' ') FOR piece IN split(replace(tags, '>', ''), '<')]
                  IF length(tag) >= 2] AS tag_list
    FROM (SELECT DISTINCT tags FROM raw_posts)),
questions AS (
    SELECT * FROM posts LEFT JOIN tag_lists USING (tags) WHERE post_type_id = 1),
answers AS (
    SELECT * FROM posts WHERE post_type_id = 2),
tag_uses AS (
    SELECT *, unnest(tag_list) AS tag, generate_subscripts(tag_list, 1) AS position FROM questions),
tagged AS (
    SELECT *, unnest(list_distinct(tag_list)) AS tag FROM questions),
reputations AS (
    SELECT id, exported_at, TRY_CAST(array_to_string(
        [byte[2] FOR byte IN regexp_extract_all(hex(reputation), '..')
         IF byte BETWEEN '30' AND '39'], '') AS BIGINT) AS points
    FROM (SELECT DISTINCT id, exported_at, reputation FROM raw_users)),
reputable AS (
    SELECT * FROM users JOIN reputations USING (id, exported_at) WHERE points > 0),
scored_posts AS (
    SELECT * FROM posts WHERE score IS NOT NULL AND owner_user_id IS NOT NULL),
updown AS (
    SELECT * FROM votes WHERE post_id IS NOT NULL AND vote_type_id IN (2, 3)),
vote_counts AS (
    SELECT post_id, count(*) FILTER (vote_type_id = 2) AS upvotes,
           count(*) FILTER (vote_type_id = 3) AS downvotes, count(*) AS total_votes
    FROM updown GROUP BY post_id),
activities AS (
    SELECT * FROM (
        SELECT owner_user_id AS user_id, creation_date FROM posts
        UNION ALL SELECT user_id, creation_date FROM comments
        UNION ALL SELECT user_id, creation_date FROM votes)
    WHERE user_id IS NOT NULL AND creation_date IS NOT NULL)
