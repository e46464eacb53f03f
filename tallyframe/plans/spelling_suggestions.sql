-- Words of four or more letters one edit from a word at least ten times as frequent.
WITH units AS (
  SELECT unnest(regexp_split_to_array(regexp_replace(line, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS unit
  FROM corpus_lines
), cleaned AS (
  SELECT upper(regexp_replace(unit, '[^a-zA-Z ]', '', 'g')) AS x FROM units
), tokens AS (
  SELECT unnest(CASE WHEN x = '' THEN [''] WHEN rtrim(x) = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(rtrim(x), ' +') END) AS word
  FROM cleaned
), counts AS (
  SELECT word, count(*)::BIGINT AS count FROM tokens WHERE word <> '' GROUP BY word
)
SELECT w.word, w.count, s.word AS suggestion, s.count AS suggestion_count
FROM counts w JOIN counts s ON s.count >= 10 * w.count AND abs(length(s.word) - length(w.word)) <= 1
WHERE length(w.word) >= 4 AND levenshtein(w.word, s.word) = 1
QUALIFY row_number() OVER (PARTITION BY w.word ORDER BY s.count DESC, s.word) = 1
