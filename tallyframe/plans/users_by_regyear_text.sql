-- Archived users as id,username<TAB>regyear lines with null markers.
SELECT coalesce(CAST(id AS VARCHAR), 'null') || ',' || coalesce(username, 'null') || chr(9) ||
       substring(file_path, strpos(file_path, 'regyear=') + 8, 4)::INTEGER AS line
FROM user_archive
