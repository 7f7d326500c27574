WITH monthly AS (
  SELECT issue_reported, date_trunc('month', published_date) AS start, count(*) AS n
  FROM $warehouse GROUP BY ALL
),
months AS (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM monthly),
filled AS (
  SELECT issue_reported, start, coalesce(n, 0) AS n
  FROM (SELECT DISTINCT issue_reported FROM monthly) CROSS JOIN months
  LEFT JOIN monthly USING (issue_reported, start)
)
SELECT f.issue_reported, year(f.start)::INTEGER AS year, month(f.start)::INTEGER AS month_num,
  f.n AS incident_count, p.n AS previous_count, (f.n - p.n) / nullif(p.n, 0) AS growth
FROM filled f
LEFT JOIN filled p ON p.issue_reported = f.issue_reported AND p.start = f.start - INTERVAL 1 YEAR
