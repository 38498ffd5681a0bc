WITH loads AS (
    SELECT *, TIMESTAMP '2021-01-01' AS load_time FROM raw_comments WHERE exported_at < '2021-01-01'
    UNION ALL SELECT *, TIMESTAMP '2022-04-01' FROM raw_comments WHERE file_year = 2020)
SELECT * EXCLUDE (file_year, load_time), file_year::VARCHAR AS year,
       min(load_time) OVER (PARTITION BY id) AS load_date
FROM loads QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_time DESC, exported_at DESC) = 1
