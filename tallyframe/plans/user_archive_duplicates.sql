-- Ids held by more than one archive row, with distinct years and usernames.
SELECT id, count(*)::BIGINT AS copies,
       count(DISTINCT substring(file_path, strpos(file_path, 'regyear=') + 8, 4)::INTEGER)::BIGINT AS years,
       count(DISTINCT username)::BIGINT AS usernames
FROM user_archive WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
