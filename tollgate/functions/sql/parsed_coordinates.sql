-- Select-list items: the two raw coordinates, read as floats.
TRY_CAST(trim(COLUMNS(['latitude', 'longitude'])) AS FLOAT)
