WITH early AS (
    SELECT * FROM raw_votes WHERE exported_at < '2021-10-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1),
delivery AS (SELECT * FROM votes WHERE exported_at >= '2021-10-01'),
touched AS (
    SELECT post_id FROM delivery UNION SELECT post_id FROM early SEMI JOIN delivery USING (id))
SELECT *, EXISTS (SELECT 1 FROM touched WHERE post_id = counts.post_id) AS affected
FROM vote_counts counts
