-- Common table expressions: each response of feed_pages with its records, null if it is bad.
bodies AS (
  SELECT *,
    CASE WHEN NOT json_valid(body) THEN NULL
         WHEN http_status = 200 AND json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
    END AS elements
  FROM feed_pages
),
responses AS (
  SELECT run_date, page_no,
    row_number() OVER (PARTITION BY run_date, page_no ORDER BY fetched_at DESC, response_id DESC)
      AS age,
    CASE WHEN len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) = len(elements)
         THEN elements END AS records
  FROM bodies
)
