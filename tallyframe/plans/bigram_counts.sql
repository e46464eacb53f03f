-- Adjacent pairs of non-empty lower-cased tokens within a line unit.
WITH units AS (
  SELECT unnest(regexp_split_to_array(regexp_replace(line, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS unit
  FROM corpus_lines
), toks AS (
  SELECT list_filter(regexp_split_to_array(lower(regexp_replace(unit, '[^a-zA-Z0-9 ]', '', 'g')), ' +'),
                     lambda t: t <> '') AS t
  FROM units
), pairs AS (
  SELECT t[i] AS first, t[i + 1] AS second
  FROM (SELECT t, unnest(range(1, len(t))) AS i FROM toks WHERE len(t) >= 2)
)
SELECT first, second, count(*)::BIGINT AS count FROM pairs GROUP BY first, second
