-- Users whose archived and current states differ, with the kind of change.
WITH archived AS (
  SELECT id, username, regexp_extract(file_path, 'regyear=(.{4})', 1)::INTEGER AS regyear FROM user_archive WHERE id IS NOT NULL
), old AS (
  SELECT id, a.regyear AS old_regyear, max(username) AS old_username
  FROM archived a JOIN (SELECT id, max(regyear) AS regyear FROM archived GROUP BY id) b USING (id, regyear) GROUP BY ALL
), new AS (
  SELECT id, year(regdate)::INTEGER AS regyear, username FROM site_users WHERE regdate IS NOT NULL
)
SELECT id, CASE WHEN old_regyear IS NULL THEN 'insert' WHEN regyear IS NULL THEN 'delete'
                WHEN old_regyear <> regyear THEN 'move' ELSE 'rename' END AS change,
       old_regyear, old_username, regyear, username
FROM old FULL JOIN new USING (id)
WHERE old_regyear IS DISTINCT FROM regyear OR old_username IS DISTINCT FROM username
