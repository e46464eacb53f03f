-- Usable records of distinct pages counted per creation day and event id.
WITH pages AS (
  SELECT row_number() OVER () AS pid, log_path, page_no, received_at, body,
         string_split(body, '<Event xmlns=') AS parts
  FROM (SELECT DISTINCT ON (log_path, page_no) * FROM event_log_pages)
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
), fields AS (
  SELECT log_path, page_no, record_no, record,
    CASE WHEN regexp_matches(record, '(?s)<EventID(\s([^>]*[^/>])?)?>(.*?)</EventID>')
         THEN regexp_extract(record, '(?s)<EventID(\s([^>]*[^/>])?)?>(.*?)</EventID>', 3) END AS id_text,
    regexp_extract(record, '(?s)<TimeCreated\s[^>]*?\bSystemTime\s*=\s*(''([^'']*)''|"([^"]*)")', 2) AS t1,
    regexp_extract(record, '(?s)<TimeCreated\s[^>]*?\bSystemTime\s*=\s*(''([^'']*)''|"([^"]*)")', 3) AS t2,
    CASE WHEN regexp_matches(record, '(?s)<Computer(\s([^>]*[^/>])?)?>(.*?)</Computer>')
         THEN regexp_extract(record, '(?s)<Computer(\s([^>]*[^/>])?)?>(.*?)</Computer>', 3) END AS host,
    regexp_replace(regexp_extract(record, '(?s)<Level(\s([^>]*[^/>])?)?>(.*?)</Level>', 3), '^\s+|\s+$', '', 'g') AS level_text,
    regexp_replace(regexp_extract(record, '(?s)<EventRecordID(\s([^>]*[^/>])?)?>(.*?)</EventRecordID>', 3), '^\s+|\s+$', '', 'g') AS rid_text,
    CASE WHEN regexp_matches(record, '(?s)<Provider\s[^>]*?\bName\s*=\s*(''([^'']*)''|"([^"]*)")')
         THEN regexp_extract(record, '(?s)<Provider\s[^>]*?\bName\s*=\s*(''([^'']*)''|"([^"]*)")', 2)
              || regexp_extract(record, '(?s)<Provider\s[^>]*?\bName\s*=\s*(''([^'']*)''|"([^"]*)")', 3) END AS provider,
    CASE WHEN regexp_matches(record, '(?s)<Data\s+Name\s*=\s*(''SubjectUserName''|"SubjectUserName")([^>]*[^/>])?>(.*?)</Data>')
         THEN regexp_extract(record, '(?s)<Data\s+Name\s*=\s*(''SubjectUserName''|"SubjectUserName")([^>]*[^/>])?>(.*?)</Data>', 3) END AS "user",
    CASE WHEN regexp_matches(record, '(?s)<Data\s+Name\s*=\s*(''Message''|"Message")([^>]*[^/>])?>(.*?)</Data>')
         THEN regexp_extract(record, '(?s)<Data\s+Name\s*=\s*(''Message''|"Message")([^>]*[^/>])?>(.*?)</Data>', 3) END AS raw_message
  FROM records
), typed AS (
  SELECT log_path, page_no, record_no,
    CASE WHEN regexp_full_match(regexp_replace(id_text, '^\s+|\s+$', '', 'g'), '[0-9]+')
         THEN TRY_CAST(regexp_replace(id_text, '^\s+|\s+$', '', 'g') AS INTEGER) END AS event_id,
    CASE WHEN regexp_full_match(t1 || t2, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z')
         THEN TRY_CAST(regexp_extract(t1 || t2, '^([0-9-]{10})T([0-9:]{8})', 1) || ' ' ||
                       regexp_extract(t1 || t2, '^([0-9-]{10})T([0-9:]{8})', 2) ||
                       coalesce(regexp_extract(t1 || t2, '([.][0-9]{1,6})', 1), '') AS TIMESTAMP) END AS created_at,
    host,
    CASE WHEN regexp_full_match(level_text, '[0-9]+') THEN TRY_CAST(level_text AS INTEGER) END AS level,
    CASE WHEN regexp_full_match(rid_text, '[0-9]+') THEN TRY_CAST(rid_text AS BIGINT) END AS record_id,
    provider, "user",
    replace(replace(replace(replace(replace(raw_message, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS message
  FROM fields
), events AS (
  SELECT * FROM typed WHERE event_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT created_at::DATE AS day, event_id, count(*)::BIGINT AS count FROM events GROUP BY ALL
