WITH lines AS (
  SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
  FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines),
hosts AS (SELECT source, count(*) AS total FROM documents GROUP BY source),
decisions AS (
  SELECT t.source, content,
    content <> '' AND count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / total > 0.01 AS cut
  FROM trimmed t JOIN hosts h ON t.source IS NOT DISTINCT FROM h.source
  GROUP BY t.source, content, total),
cleaned AS (
  SELECT doc_id, count_if(cut) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT cut), '') AS text
  FROM trimmed t JOIN decisions v ON t.source IS NOT DISTINCT FROM v.source AND t.content = v.content
  GROUP BY doc_id)
SELECT doc_id, source, cleaned.text, coalesce(n_removed, 0)::BIGINT AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
