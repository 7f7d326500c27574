WITH raw AS (FROM incident_updates WHERE traffic_report_id IS NOT NULL), $refined,
marked AS (
  SELECT address, traffic_report_id, published_date,
    published_date
      > lag(published_date) OVER (PARTITION BY address ORDER BY published_date) + INTERVAL 30 MINUTE
      AS follows_gap
  FROM refined WHERE published_date IS NOT NULL AND trim(address, ' ') <> ''
),
numbered AS (
  SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY address ORDER BY published_date) AS burst
  FROM marked
)
SELECT address, min(published_date) AS first_published, max(published_date) AS last_published,
  count(DISTINCT traffic_report_id) AS incidents
FROM numbered GROUP BY address, burst HAVING incidents >= 2
