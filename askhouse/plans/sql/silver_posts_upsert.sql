SELECT * EXCLUDE (file_year), file_year::VARCHAR AS year,
       if(id IN (SELECT id FROM raw_posts WHERE exported_at < '2021-01-01'),
          TIMESTAMP '2021-01-01', TIMESTAMP '2022-04-01') AS load_date
FROM posts
