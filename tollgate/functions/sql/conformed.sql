-- A common table expression on refined: the warehouse's types, and which columns are null.
conformed AS (
  SELECT
    * REPLACE (
      date_trunc('second', published_date) AS published_date,
      date_trunc('second', traffic_report_status_date_time) AS traffic_report_status_date_time,
      latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, year::BIGINT AS year),
    concat_ws(',',
      CASE WHEN address IS NULL THEN 'address' END,
      CASE WHEN issue_reported IS NULL THEN 'issue_reported' END,
      CASE WHEN published_date IS NULL THEN 'month,published_date' END,
      CASE WHEN traffic_report_id IS NULL THEN 'traffic_report_id' END,
      CASE WHEN traffic_report_status_date_time IS NULL THEN 'traffic_report_status_date_time' END,
      CASE WHEN year IS NULL THEN 'year' END) AS null_columns
  FROM refined
)
