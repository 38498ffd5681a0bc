WITH cells AS (
    SELECT *, column_name IN ('title', 'tags', 'body', 'content_license') AS is_text
    FROM (SELECT file_year, COLUMNS(* EXCLUDE (file_year))::VARCHAR FROM raw_posts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_year)))))
SELECT file_year, column_name, count(*) AS num_rows, count(*) - count(value) AS num_nulls,
       count(DISTINCT value) AS num_distinct,
       if(is_text, count(*) FILTER (value = ''), NULL) AS num_empty,
       if(is_text, max(length(value)), NULL)::INT AS max_length
FROM cells GROUP BY file_year, column_name, is_text
