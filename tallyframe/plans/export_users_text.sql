-- Users as unquoted id,username lines with null markers.
SELECT coalesce(CAST(id AS VARCHAR), 'null') || ',' || coalesce(username, 'null') AS line FROM site_users
