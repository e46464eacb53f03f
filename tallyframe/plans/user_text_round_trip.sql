-- Users whose exported text line does not give back their username.
WITH sent AS (
  SELECT id, username, regexp_extract(id::VARCHAR || ',' || coalesce(username, 'null'), '^[^\r\n]*') AS line FROM site_users
), fields AS (
  SELECT id, username, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM sent
), back AS (
  SELECT id, username, len(f) < 2 AS bad, CASE WHEN len(f) > 1 AND f[2] <> 'null' THEN f[2] END AS read_username FROM fields
)
SELECT id, username, CASE WHEN bad THEN 'rejected' ELSE 'changed' END AS outcome, read_username
FROM back WHERE bad OR username IS DISTINCT FROM read_username
