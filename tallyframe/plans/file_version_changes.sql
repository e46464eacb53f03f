-- Lines whose number of copies differs from the version before.
WITH versions AS (
  SELECT path, ingested_at, lag(ingested_at) OVER (PARTITION BY path ORDER BY ingested_at) AS earlier
  FROM (SELECT DISTINCT path, ingested_at FROM corpus_lines)
), counts AS (
  SELECT path, ingested_at, line, count(*) AS copies FROM corpus_lines GROUP BY ALL
), old AS (
  SELECT v.path, v.ingested_at, line, copies FROM versions v JOIN counts c ON c.path = v.path AND c.ingested_at = earlier
), new AS (
  SELECT c.* FROM versions v JOIN counts c USING (path, ingested_at) WHERE earlier IS NOT NULL
)
SELECT path, ingested_at, line, coalesce(old.copies, 0)::BIGINT AS old_copies, coalesce(new.copies, 0)::BIGINT AS new_copies
FROM old FULL JOIN new USING (path, ingested_at, line) WHERE old_copies <> new_copies
