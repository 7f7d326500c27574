WITH daily AS (
  SELECT issue_reported, published_date::DATE AS day, count(*) AS n FROM $warehouse GROUP BY ALL
)
SELECT d.issue_reported, d.day AS incident_day, d.n AS incident_count,
  coalesce(sum(p.n), 0) / 8 AS usual_count,
  (d.n - usual_count) / sqrt(greatest(usual_count, 1)) AS score, score >= 3 AS is_unusual
FROM daily d
LEFT JOIN daily p
  ON p.issue_reported = d.issue_reported AND d.day - p.day IN (7, 14, 21, 28, 35, 42, 49, 56)
WHERE d.day >= (SELECT min(day) + 56 FROM daily)
GROUP BY d.issue_reported, d.day, d.n
