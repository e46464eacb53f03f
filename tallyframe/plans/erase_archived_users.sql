-- Archive files that hold users without a name on the site, with the rows to erase and to keep.
SELECT file_path, count(*) FILTER (gone) AS removed, count(*) FILTER (NOT gone) AS kept
FROM (SELECT file_path, coalesce(id IN (SELECT id FROM site_users WHERE username IS NULL), false) AS gone FROM user_archive)
GROUP BY file_path HAVING count(*) FILTER (gone) > 0
