WITH span AS (
    SELECT min(creation_date) AS start,
           date_diff('month', min(creation_date), max(creation_date)) + 1 AS n
    FROM questions),
counts AS (
    SELECT tag, date_diff('month', (SELECT start FROM span), creation_date) AS x, count(*) AS y
    FROM tagged WHERE creation_date IS NOT NULL GROUP BY 1, 2),
grid AS (
    SELECT tag, unnest(range((SELECT n FROM span))) AS x FROM (SELECT DISTINCT tag FROM counts)),
fits AS (
    SELECT tag, sum(y)::BIGINT AS num_questions,
           if(count(*) > 1, regr_slope(coalesce(y, 0), x), 0) AS b,
           avg(coalesce(y, 0)) + b * (count(*) - avg(x)) AS ahead
    FROM grid LEFT JOIN counts USING (tag, x) GROUP BY tag)
SELECT tag, num_questions, if(abs(b) <= 1e-9, 0, b) AS slope,
       if(abs(ahead) <= 1e-9, 0, ahead) AS forecast
FROM fits
