SELECT * EXCLUDE (file_year), file_year::VARCHAR AS year,
       if(id IN (SELECT id FROM raw_votes
                 WHERE exported_at < (SELECT max(exported_at)::DATE FROM raw_votes)),
          TIMESTAMP '2022-03-31', TIMESTAMP '2022-04-01') AS load_date
FROM votes
