-- Users registered in 2011 or 2012, with their registration year.
SELECT id, username, year(regdate)::INTEGER AS regyear
FROM site_users WHERE year(regdate) IN (2011, 2012)
