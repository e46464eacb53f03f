-- Term frequency times ln(documents / documents holding the word).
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
  WHERE word <> '' AND word NOT IN (SELECT word FROM stop_list) GROUP BY word, file
), docs AS (SELECT file, sum(n) AS total FROM counts GROUP BY file),
dfs AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
nd AS (SELECT count(*) AS n_docs FROM docs)
SELECT c.word, c.file, c.n / d.total AS tf, ln(nd.n_docs / f.df) AS idf,
       (c.n / d.total) * ln(nd.n_docs / f.df) AS tf_idf
FROM counts c JOIN docs d USING (file) JOIN dfs f USING (word), nd
