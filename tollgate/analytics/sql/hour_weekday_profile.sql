WITH days AS (
  SELECT unnest(generate_series(min(published_date)::DATE, max(published_date)::DATE, INTERVAL 1 DAY))
    AS day
  FROM $warehouse
)
SELECT w::INTEGER AS weekday_no, h::INTEGER AS hour_of_day, coalesce(n, 0) AS incident_count,
  incident_count / such_days AS mean_per_day
FROM range(1, 8) weekdays(w) CROSS JOIN range(24) hours(h)
LEFT JOIN (
  SELECT isodow(published_date) AS w, hour(published_date) AS h, count(*) AS n
  FROM $warehouse GROUP BY ALL) USING (w, h)
LEFT JOIN (SELECT isodow(day) AS w, count(*) AS such_days FROM days GROUP BY ALL) USING (w)
