WITH $responses
SELECT run_date,
  count(*) AS responses,
  count(*) FILTER (records IS NULL) AS bad_responses,
  count(*) FILTER (age = 1) AS page_count,
  count(*) FILTER (age = 2) AS retried_pages,
  count(*) FILTER (age = 1 AND records IS NULL) AS bad_pages,
  coalesce(sum(len(records)) FILTER (age = 1), 0)::BIGINT AS record_count,
  bad_pages = 0 AS is_complete,
  record_count >= 500000 AS at_cap
FROM responses GROUP BY run_date
