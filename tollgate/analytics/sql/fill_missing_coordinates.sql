WITH medians AS (
  SELECT address, quantile_disc(latitude, 0.5) AS latitude, quantile_disc(longitude, 0.5) AS longitude
  FROM warehouse_incidents WHERE $has_position AND trim(address, ' ') <> '' GROUP BY address
)
SELECT traffic_report_id, published_date, address, latitude, longitude, 'reported' AS position_source
FROM $warehouse WHERE $has_position
UNION ALL
SELECT traffic_report_id, published_date, address, medians.latitude, medians.longitude,
  CASE WHEN medians.latitude IS NULL THEN 'none' ELSE 'address' END
FROM (FROM $warehouse WHERE NOT $has_position) LEFT JOIN medians USING (address)
