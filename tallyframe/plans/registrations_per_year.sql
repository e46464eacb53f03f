-- Users per calendar year of registration, the null year included.
SELECT year(regdate)::INTEGER AS regyear, count(*)::BIGINT AS users FROM site_users GROUP BY 1
