WITH early AS (
    SELECT * FROM raw_votes WHERE exported_at < '2021-01-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1),
loads AS (
    SELECT post_id, vote_type_id, count(*) AS n, TIMESTAMP '2021-01-01' AS load_time
    FROM early GROUP BY 1, 2
    UNION ALL
    SELECT post_id, vote_type_id, count(*), TIMESTAMP '2022-04-01' FROM votes GROUP BY 1, 2)
SELECT post_id, vote_type_id, arg_max(n, load_time) AS num_votes, min(load_time) AS load_date
FROM loads GROUP BY post_id, vote_type_id
