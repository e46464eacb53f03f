-- Each document's ten most frequent kept words, ties by word bytes.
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
  SELECT file, word, count(*)::BIGINT AS count FROM tokens
  WHERE word <> '' AND word NOT IN (SELECT word FROM stop_list) GROUP BY file, word
)
SELECT file, rank, word, count FROM (
  SELECT file, word, count,
         (row_number() OVER (PARTITION BY file ORDER BY count DESC, word ASC))::INTEGER AS rank
  FROM counts) WHERE rank <= 10
