-- Per export file: lines, lines with fewer than two fields, lines with an unreadable id.
WITH f AS (
  SELECT file_path, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM user_text_lines
), j AS (
  SELECT file_path, len(f) < 2 AS few,
         len(f) >= 2 AND f[1] NOT IN ('null', '')
           AND (NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL) AS bad_id
  FROM f
)
SELECT file_path, count(*)::BIGINT AS lines, count(*) FILTER (WHERE few)::BIGINT AS few_fields,
       count(*) FILTER (WHERE bad_id)::BIGINT AS bad_id
FROM j GROUP BY file_path
