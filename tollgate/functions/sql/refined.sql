-- Common table expressions on one named raw: typed has no defaults yet, refined has.
typed AS (
  SELECT
    * EXCLUDE (published_date, issue_reported, location, latitude, longitude, address,
               traffic_report_status, traffic_report_status_date_time),
    $parsed_times, $parsed_coordinates, $titled_texts
  FROM raw
),
refined AS (
  SELECT
    * REPLACE (coalesce(latitude, 0::FLOAT) AS latitude, coalesce(longitude, 0::FLOAT) AS longitude,
               coalesce(traffic_report_status, 'Undefine') AS traffic_report_status),
    year(published_date)::INTEGER AS year,
    strftime(published_date, '%-m.%B') AS month
  FROM typed
)
