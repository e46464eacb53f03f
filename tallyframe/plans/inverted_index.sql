-- Each non-stop word's map of document (base name) to occurrences.
WITH units AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS file,
         unnest(regexp_split_to_array(regexp_replace(line, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS unit
  FROM corpus_lines
), cleaned AS (
  SELECT file, lower(regexp_replace(unit, '[^a-zA-Z0-9 ]', '', 'g')) AS x FROM units
), tokens AS (
  SELECT file, unnest(CASE WHEN x = '' THEN [''] WHEN rtrim(x) = '' THEN []::VARCHAR[]
                           ELSE regexp_split_to_array(rtrim(x), ' +') END) AS word
  FROM cleaned
), counts AS (
  SELECT word, file, count(*)::BIGINT AS n
  FROM tokens WHERE word NOT IN (SELECT word FROM stop_list)
  GROUP BY word, file
)
SELECT word, map_from_entries(list(struct_pack(key := file, value := n) ORDER BY file)) AS postings
FROM counts GROUP BY word
