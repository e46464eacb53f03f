-- The three most frequent kept words with the five tokens on either side.
WITH chosen AS (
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
  FROM counts) WHERE rank <= 3
), numbered AS (
  SELECT path, ingested_at, line_no, row_number() OVER () AS rid,
         regexp_split_to_array(regexp_replace(line, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS units
  FROM corpus_lines
), units AS (
  SELECT * EXCLUDE (units), unnest(units) AS unit, generate_subscripts(units, 1) AS unit_no FROM numbered
), cleaned AS (
  SELECT *, lower(regexp_replace(unit, '[^a-zA-Z0-9 ]', '', 'g')) AS x FROM units
), cut AS (
  SELECT *, CASE WHEN x = '' OR rtrim(x) = '' THEN []::VARCHAR[] ELSE list_filter(regexp_split_to_array(rtrim(x), ' +'), lambda t: t <> '') END AS tokens FROM cleaned
), placed AS (
  SELECT *, coalesce(sum(len(tokens)) OVER (PARTITION BY rid ORDER BY unit_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier FROM cut
), each_token AS (
  SELECT *, unnest(range(1, len(tokens) + 1)) AS i FROM placed
)
SELECT path, ingested_at, line_no, (earlier + i)::INTEGER AS position, tokens[i] AS word,
       array_to_string(tokens[greatest(i - 5, 1):i - 1], ' ') AS before,
       array_to_string(tokens[i + 1:i + 5], ' ') AS after
FROM each_token WHERE tokens[i] IN (SELECT word FROM chosen)
