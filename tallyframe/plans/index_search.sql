-- Documents holding each of the three most frequent kept words, scored by their counts.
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
  SELECT word, file, count(*)::BIGINT AS n FROM tokens
  WHERE word NOT IN (SELECT word FROM stop_list) GROUP BY word, file
), terms AS (
  SELECT word FROM (SELECT word, sum(n) AS total FROM counts WHERE word <> '' GROUP BY word)
  ORDER BY total DESC, word LIMIT 3
)
SELECT file, sum(n)::BIGINT AS score
FROM counts WHERE word IN (SELECT word FROM terms)
GROUP BY file HAVING count(*) = (SELECT count(*) FROM terms)
