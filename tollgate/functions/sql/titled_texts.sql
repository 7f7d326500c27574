-- Select-list items: the three raw texts in title case.
array_to_string(
  list_transform(
    string_split(COLUMNS(['issue_reported', 'address', 'traffic_report_status']), ' '),
    lambda word: upper(word[1]) || lower(word[2:])),
  ' ')
