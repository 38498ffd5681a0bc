SELECT *, ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto',
           'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][month] AS month_name
FROM (
    SELECT month(creation_date)::INT AS month, tag, count(*) AS question_count,
           sum(score)::BIGINT AS total_score, sum(score) / count(*) AS avg_score
    FROM tag_uses SEMI JOIN scored_posts USING (id)
    WHERE file_year = 2021 AND creation_date IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 3)
