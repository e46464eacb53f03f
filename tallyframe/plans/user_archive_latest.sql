-- One row per archived id: its latest year and the greatest username of that year.
WITH a AS (
  SELECT id, username, substring(file_path, strpos(file_path, 'regyear=') + 8, 4)::INTEGER AS regyear
  FROM user_archive WHERE id IS NOT NULL
), m AS (SELECT id, max(regyear) AS regyear FROM a GROUP BY id)
SELECT id, max(a.username) AS username, regyear FROM a JOIN m USING (id, regyear) GROUP BY id, regyear
