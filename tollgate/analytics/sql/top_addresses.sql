WITH raw AS (FROM incident_reports), $refined
SELECT (row_number() OVER (ORDER BY count(*) DESC, address))::INTEGER AS rank_no, address,
  count(*) AS incident_count, count(DISTINCT traffic_report_id) AS distinct_ids,
  count(*) / sum(count(*)) OVER () AS share_of_all
FROM refined WHERE trim(address, ' ') <> '' GROUP BY address
QUALIFY rank_no <= 100
