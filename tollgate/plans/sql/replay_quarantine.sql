WITH reports AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM incident_reports),
raw AS (
  SELECT false AS is_replay, * FROM reports
  UNION ALL BY NAME
  SELECT true AS is_replay, * EXCLUDE (published_date, traffic_report_status_date_time),
    coalesce(
      try_strptime(
        regexp_extract(COLUMNS('_date'), '^ *(\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M) *$', 1),
        '%m/%d/%Y %I:%M:%S %p')::VARCHAR,
      COLUMNS('_date'))
  FROM reports
),
$refined, $conformed
SELECT $ten_columns,
  CASE WHEN null_columns <> '' THEN 'quarantine'
       WHEN row_no IN (SELECT row_no FROM conformed WHERE null_columns <> '') THEN 'replayed'
       ELSE 'table' END AS destination,
  null_columns
FROM conformed WHERE is_replay
