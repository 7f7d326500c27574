WITH raw AS (FROM incident_updates), $refined,
lags AS (
  SELECT received_at::DATE AS received_day,
    (epoch_us(received_at) - epoch_us(traffic_report_status_date_time)) / 1e6 AS seconds
  FROM refined
)
SELECT received_day, count(*) AS deliveries, count(*) - count(seconds) AS without_lag,
  count(*) FILTER (seconds < 0) AS early, count(*) FILTER (seconds > 3600) AS over_hour,
  count(*) FILTER (seconds > 86400) AS over_day, quantile_disc(seconds, 0.5) AS median_lag,
  quantile_disc(seconds, 0.95) AS p95_lag, max(seconds) AS max_lag
FROM lags GROUP BY received_day
