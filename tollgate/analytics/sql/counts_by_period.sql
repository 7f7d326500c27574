WITH monthly AS (
  SELECT year(published_date)::INTEGER AS year, month(published_date)::INTEGER AS month_num,
    strftime(published_date, '%-m.%B') AS month, count(*) AS incident_count
  FROM $warehouse GROUP BY 1, 2, 3
)
SELECT year, month_num, month, (row_number() OVER (ORDER BY year, month_num))::INTEGER AS period_no,
  incident_count,
  (sum(incident_count) OVER (PARTITION BY year ORDER BY month_num))::BIGINT AS year_to_date
FROM monthly
