-- Per export: pages, complete and truncated records, missing and bad ids.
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
SELECT p.log_path, p.pages, coalesce(r.records, 0)::BIGINT AS records,
       coalesce(c.truncated, 0)::BIGINT AS truncated,
       coalesce(r.missing_id, 0)::BIGINT AS missing_id, coalesce(r.bad_id, 0)::BIGINT AS bad_id
FROM (SELECT log_path, count(*)::BIGINT AS pages FROM pages GROUP BY log_path) p
LEFT JOIN (SELECT log_path, count(*) AS truncated FROM cut WHERE e = 0 GROUP BY log_path) c USING (log_path)
LEFT JOIN (
  SELECT log_path, count(*) AS records,
         count(*) FILTER (WHERE v IS NULL) AS missing_id,
         count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '[0-9]+')) AS bad_id
  FROM (SELECT log_path, CASE WHEN regexp_matches(record, '(?s)<EventID(\s([^>]*[^/>])?)?>(.*?)</EventID>')
                              THEN regexp_extract(record, '(?s)<EventID(\s([^>]*[^/>])?)?>(.*?)</EventID>', 3) END AS v
        FROM records)
  GROUP BY log_path) r USING (log_path)
