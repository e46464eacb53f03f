-- Upper-cased tokens of ASCII letters and digits, split per line unit as String.split does.
WITH units AS (
  SELECT unnest(regexp_split_to_array(regexp_replace(line, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS unit
  FROM corpus_lines
), cleaned AS (
  SELECT upper(regexp_replace(unit, '[^a-zA-Z0-9 ]', '', 'g')) AS x FROM units
), tokens AS (
  SELECT unnest(CASE WHEN x = '' THEN [''] WHEN rtrim(x) = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(rtrim(x), ' +') END) AS word
  FROM cleaned
)
SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word
