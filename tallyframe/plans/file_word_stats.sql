-- Per file version: rows, whitespace tokens, distinct tokens, token-less rows.
WITH per_line AS (
  SELECT path, ingested_at, line_no,
         list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda t: t <> '') AS toks
  FROM corpus_lines
), lines AS (
  SELECT path, ingested_at, count(*)::BIGINT AS lines, sum(len(toks))::BIGINT AS tokens,
         count(*) FILTER (WHERE len(toks) = 0)::BIGINT AS empty_lines
  FROM per_line GROUP BY path, ingested_at
), dist AS (
  SELECT path, ingested_at, count(DISTINCT tok)::BIGINT AS distinct_tokens
  FROM (SELECT path, ingested_at, unnest(toks) AS tok FROM per_line)
  GROUP BY path, ingested_at
)
SELECT l.path, l.ingested_at, l.lines, l.tokens, coalesce(d.distinct_tokens, 0)::BIGINT AS distinct_tokens,
       l.empty_lines
FROM lines l LEFT JOIN dist d USING (path, ingested_at)
