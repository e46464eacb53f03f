-- Readable user lines: at least two fields after trailing empty ones are dropped,
-- an id that is null, empty or a signed 64-bit decimal, 'null' usernames as NULL.
WITH f AS (
  SELECT file_path, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM user_text_lines
), j AS (
  SELECT file_path, line_no, f, len(f) >= 2 AS two, f[1] IN ('null', '') AS null_id,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id
  FROM f
)
SELECT file_path, line_no, CASE WHEN null_id THEN NULL ELSE id END AS id,
       CASE WHEN f[2] = 'null' THEN NULL ELSE f[2] END AS username
FROM j WHERE two AND (null_id OR id IS NOT NULL)
