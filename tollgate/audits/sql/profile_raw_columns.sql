WITH counted AS (
  SELECT column_name, value, count(*) AS n
  FROM incident_reports UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  GROUP BY ALL
  UNION ALL
  SELECT column_name, NULL, 0 FROM (DESCRIBE incident_reports)
)
SELECT column_name, sum(n)::BIGINT AS row_count,
  coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
  coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
  count(value) AS distinct_count,
  min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
  first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
  max(n) FILTER (value IS NOT NULL) AS top_count
FROM counted GROUP BY column_name
