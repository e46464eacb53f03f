-- Records counted by the raw text of their first EventID element.
WITH pages AS (
  SELECT row_number() OVER () AS pid, log_path, page_no, received_at, body,
         string_split(body, '<Event xmlns=') AS parts
  FROM event_log_pages
), starts AS (
  SELECT pid, log_path, page_no, received_at, body,
         (list_sum(list_transform(parts[1:k - 1], lambda x: length(x))) + (k - 2) * 13 + 1)::BIGINT AS p, k
  FROM (SELECT *, unnest(range(2, len(parts) + 1)) AS k FROM pages)
), cut AS (
  -- A start tag that no end tag separates from the one before is part of that record.
  SELECT *, strpos(substring(body, p), '</Event>') AS e FROM starts
  QUALIFY e = 0 OR row_number() OVER (PARTITION BY pid, p + e ORDER BY k) = 1
), records AS (
  SELECT pid, log_path, page_no, received_at,
         (row_number() OVER (PARTITION BY pid ORDER BY k))::INTEGER AS record_no,
         left(substring(body, p), e + 7) AS record
  FROM cut WHERE e > 0
)
SELECT value, count(*)::BIGINT AS count FROM (
  SELECT regexp_extract(record, '(?s)<EventID(\s([^>]*[^/>])?)?>(.*?)</EventID>', 3) AS value FROM records
  WHERE regexp_matches(record, '(?s)<EventID(\s([^>]*[^/>])?)?>(.*?)</EventID>'))
GROUP BY value
