WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
  FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
  SELECT doc_id, number AS first, lead(number, 2) OVER following AS last,
         [content, lead(content) OVER following, lead(content, 2) OVER following] AS contents
  FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines)
  WHERE content <> ''
  WINDOW following AS (PARTITION BY doc_id ORDER BY number)
), later AS (
  SELECT * FROM windows WHERE last IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first) > 1
), marked AS (
  SELECT *, EXISTS (FROM later WHERE later.doc_id = lines.doc_id AND number BETWEEN first AND last) AS gone
  FROM lines
)
SELECT doc_id, count(number) AS n_lines, count(*) FILTER (gone) AS n_removed,
       CASE WHEN count(number) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT gone), '') END AS text
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
