SELECT id, coalesce(p.n, 0) AS total_posts, coalesce(v.n, 0) AS total_votes
FROM (SELECT owner_user_id AS id, count(*) AS n FROM scored_posts
      WHERE file_year = 2021 GROUP BY 1) p
FULL JOIN (SELECT user_id AS id, count(*) AS n FROM updown GROUP BY 1) v USING (id)
