-- Words held by at least half of the documents that have any token.
WITH units AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS file,
         unnest(regexp_split_to_array(regexp_replace(line, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS unit
  FROM corpus_lines
), tokens AS (
  SELECT file, unnest(list_filter(
           regexp_split_to_array(lower(regexp_replace(unit, '[^a-zA-Z0-9 ]', '', 'g')), ' +'),
           lambda t: t <> '')) AS word
  FROM units
), pairs AS (SELECT DISTINCT word, file FROM tokens),
nd AS (SELECT count(DISTINCT file) AS n FROM pairs),
files AS (SELECT word, count(*)::BIGINT AS files FROM pairs GROUP BY word)
SELECT word, files, files / nd.n AS share FROM files, nd WHERE files * 2 >= nd.n
