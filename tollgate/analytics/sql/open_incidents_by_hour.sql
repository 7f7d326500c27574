WITH spans AS (
  SELECT epoch(published_date)::BIGINT AS opens,
    epoch(traffic_report_status_date_time)::BIGINT AS closes
  FROM warehouse_incidents WHERE traffic_report_status = 'Archived' AND closes > opens
),
pieces AS (
  SELECT start, greatest(opens, start) AS opens, least(closes, start + 3600) AS closes
  FROM (SELECT *, unnest(range(floor(opens / 3600)::BIGINT * 3600, closes, 3600)) AS start FROM spans)
),
levels AS (
  SELECT a.start, count(*) AS open_then
  FROM (SELECT DISTINCT start, opens FROM pieces) a
  JOIN pieces b ON a.start = b.start AND b.opens <= a.opens AND a.opens < b.closes
  GROUP BY a.start, a.opens
)
SELECT make_timestamp(start * 1000000) AS hour_start, count(*) AS open_incidents, peak_open,
  sum(closes - opens)::BIGINT AS open_seconds
FROM pieces JOIN (SELECT start, max(open_then) AS peak_open FROM levels GROUP BY start) USING (start)
GROUP BY start, peak_open
