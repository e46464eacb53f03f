-- Whitespace tokens holding at least a thousandth of all tokens, exact counts.
WITH toks AS (
  SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM corpus_lines
), counts AS (
  SELECT word, count(*)::BIGINT AS est_count FROM toks WHERE word <> '' GROUP BY word
)
SELECT word, est_count FROM counts
WHERE est_count * 1000 >= (SELECT sum(est_count) FROM counts)
