-- Term counts per document over the latest version of every path.
WITH latest AS (
  SELECT * FROM corpus_lines c
  WHERE ingested_at = (SELECT max(ingested_at) FROM corpus_lines d WHERE d.path = c.path)
), units AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS file,
         unnest(regexp_split_to_array(regexp_replace(line, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS unit
  FROM latest
), cleaned AS (
  SELECT file, lower(regexp_replace(unit, '[^a-zA-Z0-9 ]', '', 'g')) AS x FROM units
), tokens AS (
  SELECT file, unnest(CASE WHEN x = '' THEN [''] WHEN rtrim(x) = '' THEN []::VARCHAR[]
                           ELSE regexp_split_to_array(rtrim(x), ' +') END) AS word
  FROM cleaned
)
SELECT word, file, count(*)::BIGINT AS count
FROM tokens WHERE word NOT IN (SELECT word FROM stop_list)
GROUP BY word, file
