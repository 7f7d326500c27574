SELECT date_trunc('hour', received_at::TIMESTAMP) AS hour_start,
  count(*) - count(traffic_report_id) AS null_ids, count(*) - count(address) AS null_addresses,
  null_ids + null_addresses = 0 AS passed,
  CASE WHEN passed THEN count(*) ELSE 0 END AS published_rows,
  count(*) - published_rows AS held_rows
FROM incident_updates GROUP BY hour_start
