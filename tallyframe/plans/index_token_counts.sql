-- Tokens kept and skipped by the stop list, and the stop list's row count.
WITH units AS (
  SELECT unnest(regexp_split_to_array(regexp_replace(line, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS unit
  FROM corpus_lines
), cleaned AS (
  SELECT lower(regexp_replace(unit, '[^a-zA-Z0-9 ]', '', 'g')) AS x FROM units
), tokens AS (
  SELECT unnest(CASE WHEN x = '' THEN [''] WHEN rtrim(x) = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(rtrim(x), ' +') END) AS word
  FROM cleaned
)
SELECT count(*) FILTER (WHERE word NOT IN (SELECT word FROM stop_list))::BIGINT AS counted,
       count(*) FILTER (WHERE word IN (SELECT word FROM stop_list))::BIGINT AS skipped,
       (SELECT count(*) FROM stop_list)::BIGINT AS stop_words
FROM tokens
