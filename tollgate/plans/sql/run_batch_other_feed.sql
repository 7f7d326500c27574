SELECT event_id, date_trunc('second', ts)::TIMESTAMP AS ts, user_id,
  coalesce(
    array_to_string(
      list_transform(string_split(event_type, ' '), lambda word: upper(word[1]) || lower(word[2:])),
      ' '),
    'Undefine') AS event_type,
  coalesce(value::FLOAT::DOUBLE, 0) AS value, year(ts) AS year, strftime(ts, '%-m.%B') AS month
FROM events
