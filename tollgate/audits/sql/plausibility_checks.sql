WITH judged AS (
  SELECT year,
    latitude = 0 OR longitude = 0 AS zero_coordinate,
    -- isnan would be answered from Parquet statistics, which leave NaN out.
    'nan' IN (abs(latitude)::VARCHAR, abs(longitude)::VARCHAR) AS nan_coordinate,
    (abs(latitude) > 90 AND abs(latitude)::VARCHAR <> 'nan')
      OR (abs(longitude) > 180 AND abs(longitude)::VARCHAR <> 'nan') AS coordinate_range,
    traffic_report_status_date_time < published_date AS status_before_published,
    traffic_report_status NOT IN ('Active', 'Archived') AS unknown_status,
    trim(address, ' ') = '' AS blank_address,
    trim(issue_reported, ' ') = '' AS blank_issue,
    count(*) OVER (PARTITION BY traffic_report_id) > 1 AS repeated_id
  FROM warehouse_incidents
)
SELECT year, rule_name, count(*) AS row_count, count(*) FILTER (is_broken) AS violations,
  100.0 * violations / row_count AS violation_percent
FROM judged UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (year))))
GROUP BY year, rule_name
