-- Final running word counts: whitespace tokens by exact text.
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM corpus_lines)
WHERE word <> ''
GROUP BY word
