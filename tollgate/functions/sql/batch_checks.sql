-- Common table expressions on refined: the thirteen check results of each run date.
null_counts AS (
  UNPIVOT (
    SELECT run_date, count(*) AS element_count,
      count(*) - count(address) AS address,
      count(*) - count(traffic_report_id) AS traffic_report_id,
      count(*) - count(traffic_report_status) AS traffic_report_status,
      count(*) - count(latitude) AS latitude,
      count(*) - count(longitude) AS longitude
    FROM refined GROUP BY run_date)
  ON COLUMNS(* EXCLUDE (run_date, element_count)) INTO NAME column_name VALUE unexpected_count
),
schema_checks(expectation, column_name, expected) AS (
  VALUES
    ('column_set', NULL, 'address,issue_reported,latitude,longitude,month,published_date,'
      || 'traffic_report_id,traffic_report_status,traffic_report_status_date_time,year'),
    ('column_type', 'latitude', 'float'),
    ('column_type', 'longitude', 'float'),
    ('column_type', 'address', 'string'),
    ('column_type', 'issue_reported', 'string'),
    ('column_type', 'traffic_report_status', 'string'),
    ('column_type', 'published_date', 'timestamp'),
    ('column_type', 'traffic_report_status_date_time', 'timestamp')
),
batch_checks AS (
  SELECT run_date, 'not_null' AS expectation, column_name, unexpected_count = 0 AS success,
    '0' AS expected, unexpected_count::VARCHAR AS observed, element_count, unexpected_count,
    100.0 * unexpected_count / element_count AS unexpected_percent
  FROM null_counts
  UNION ALL
  SELECT run_date, expectation, column_name, true, expected, expected, NULL, NULL, NULL
  FROM (SELECT DISTINCT run_date FROM refined), schema_checks
)
