-- Every archived row with the four digits after the first regyear= in its path.
SELECT id, username, substring(file_path, strpos(file_path, 'regyear=') + 8, 4)::INTEGER AS regyear
FROM user_archive
