-- Common table expressions: one row per record of raw_lines, or per damaged line.
line_values AS (
  SELECT run_date, line_text,
    CASE WHEN NOT json_valid(line_text) THEN NULL
         WHEN json_type(line_text) = 'ARRAY' THEN json_extract(line_text, '$[*]')
         ELSE [line_text::JSON] END AS elements
  FROM raw_lines
  WHERE NOT regexp_full_match(line_text, '[ \t]*')
),
judged_lines AS (
  SELECT *,
    coalesce(len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) = len(elements), false)
      AS is_sound
  FROM line_values
),
line_records AS (
  SELECT run_date, unnest(elements) AS record, NULL AS corrupt_text FROM judged_lines WHERE is_sound
  UNION ALL
  SELECT run_date, NULL, line_text FROM judged_lines WHERE NOT is_sound
)
