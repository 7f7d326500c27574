-- Common table expressions on conformed deliveries: the one that each changing id takes.
candidates AS (
  SELECT $ten_columns FROM conformed WHERE null_columns = ''
  QUALIFY row_number() OVER (
    PARTITION BY traffic_report_id
    ORDER BY traffic_report_status_date_time DESC, received_at DESC, delivery_id DESC) = 1
),
accepted AS (
  SELECT * FROM candidates c
  WHERE NOT EXISTS (
    FROM $warehouse w
    WHERE w.traffic_report_id = c.traffic_report_id
      AND w.traffic_report_status_date_time > c.traffic_report_status_date_time)
)
