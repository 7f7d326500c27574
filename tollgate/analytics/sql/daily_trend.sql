WITH daily AS (SELECT published_date::DATE AS day, count(*) AS n FROM $warehouse GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily)
SELECT day AS incident_day, coalesce(n, 0) AS incident_count,
  avg(incident_count) OVER (ORDER BY day ROWS 6 PRECEDING) AS mean_7d,
  avg(incident_count) OVER (ORDER BY day ROWS 27 PRECEDING) AS mean_28d,
  (sum(incident_count) OVER (ORDER BY day))::BIGINT AS running_total
FROM days LEFT JOIN daily USING (day)
