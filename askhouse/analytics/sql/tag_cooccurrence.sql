WITH sized AS (SELECT id, tag, count(*) OVER (PARTITION BY tag) AS size FROM tagged)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS num_questions,
       count(*) * (SELECT count(DISTINCT id) FROM tagged) / (a.size * b.size) AS lift
FROM sized a JOIN sized b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.size, b.size HAVING count(*) >= 5
