WITH ranked AS (
  SELECT year, issue_reported, address, count(*) AS incident_count,
    row_number() OVER (PARTITION BY year, issue_reported ORDER BY count(*) DESC, address) AS place
  FROM warehouse_incidents WHERE trim(address, ' ') <> '' GROUP BY year, issue_reported, address
)
SELECT r.year, r.issue_reported, r.place::INTEGER AS rank_no, r.address, r.incident_count,
  p.place AS previous_rank
FROM ranked r
LEFT JOIN ranked p
  ON p.year = r.year - 1 AND p.issue_reported = r.issue_reported AND p.address = r.address
WHERE r.place <= 5
