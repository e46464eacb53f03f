-- The hundred most frequent kept words, ties by word bytes.
WITH units AS (
  SELECT unnest(regexp_split_to_array(regexp_replace(line, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS unit
  FROM corpus_lines
), cleaned AS (
  SELECT lower(regexp_replace(unit, '[^a-zA-Z0-9 ]', '', 'g')) AS x FROM units
), tokens AS (
  SELECT unnest(CASE WHEN x = '' THEN [''] WHEN rtrim(x) = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(rtrim(x), ' +') END) AS word
  FROM cleaned
), counts AS (
  SELECT word, count(*)::BIGINT AS count FROM tokens
  WHERE word <> '' AND word NOT IN (SELECT word FROM stop_list) GROUP BY word
)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY count DESC, word ASC))::INTEGER AS rank, word, count
  FROM counts) WHERE rank <= 100
