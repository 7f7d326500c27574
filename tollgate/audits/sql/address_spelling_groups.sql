WITH spellings AS (
  SELECT address, count(*) AS n,
    regexp_split_to_array(regexp_replace(upper(address), '[ \t\n\r\x{A0}]+', ' ', 'g'), '[/&]')
      .list_transform(lambda piece: trim(piece, ' '))
      .list_filter(lambda piece: piece <> '')
      .list_sort()
      .array_to_string(' / ') AS address_key
  FROM incident_reports GROUP BY address
)
SELECT address_key, count(*) AS spellings, sum(n)::BIGINT AS row_count,
  first(address ORDER BY n DESC, address) AS usual_spelling
FROM spellings WHERE address_key <> '' GROUP BY address_key HAVING count(*) > 1
