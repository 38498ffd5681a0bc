SELECT p.id AS post_id, owner_user_id AS user_id, count(b.id) AS badges_held,
       last(name ORDER BY award_date, b.id) AS latest_badge
FROM posts p
LEFT JOIN badges b
    ON b.user_id = owner_user_id AND name IS NOT NULL AND award_date <= creation_date
WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL
GROUP BY p.id, owner_user_id
