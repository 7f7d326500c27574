WITH lost AS (
  SELECT *, row_number() OVER () AS row_no
  FROM (
    SELECT traffic_report_id, latitude AS raw_latitude, longitude AS raw_longitude,
      regexp_extract(location, 'POINT *\( *([^ ]+) +([^ )]+) *\)', ['east', 'north']) AS point,
      $parsed_coordinates
    FROM incident_reports)
  WHERE $has_position IS NOT TRUE
),
readings AS (
  SELECT row_no, TRY_CAST(point.north AS FLOAT) AS latitude,
    TRY_CAST(point.east AS FLOAT) AS longitude, 'location' AS recovered_from
  FROM lost
  UNION ALL
  SELECT row_no, longitude, latitude, 'swap' FROM lost
),
best AS (
  FROM readings WHERE $has_position
  QUALIFY recovered_from = min(recovered_from) OVER (PARTITION BY row_no)
)
SELECT traffic_report_id, raw_latitude, raw_longitude, best.latitude, best.longitude, recovered_from
FROM lost LEFT JOIN best USING (row_no)
