-- Select-list items: the two raw times, read as ISO 8601.
TRY_CAST(
  regexp_replace(regexp_replace(
    regexp_extract(
      trim(COLUMNS(['published_date', 'traffic_report_status_date_time'])),
      '^\d{4}(-\d\d(-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?)?)?$'),
    '^(\d{4})$', '\1-01'), '^(\d{4}-\d\d)$', '\1-01')
  AS TIMESTAMPTZ)::TIMESTAMP
