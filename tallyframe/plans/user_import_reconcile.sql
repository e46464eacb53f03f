-- Per year: database users, archived ids, ids missing from and unexpected in the archive.
WITH db AS (SELECT id, year(regdate)::INTEGER AS y FROM site_users),
arch AS (
  SELECT DISTINCT id, substring(file_path, strpos(file_path, 'regyear=') + 8, 4)::INTEGER AS y
  FROM user_archive WHERE id IS NOT NULL
), years AS (SELECT y FROM db WHERE y IS NOT NULL UNION SELECT y FROM arch)
SELECT years.y AS regyear,
  (SELECT count(*) FROM db WHERE db.y = years.y)::BIGINT AS db_users,
  (SELECT count(*) FROM arch WHERE arch.y = years.y)::BIGINT AS archived_ids,
  (SELECT count(*) FROM db WHERE db.y = years.y
     AND NOT EXISTS (SELECT 1 FROM arch WHERE arch.id = db.id AND arch.y = years.y))::BIGINT AS missing,
  (SELECT count(*) FROM arch WHERE arch.y = years.y
     AND NOT EXISTS (SELECT 1 FROM db WHERE db.id = arch.id AND db.y = years.y))::BIGINT AS unexpected
FROM years
