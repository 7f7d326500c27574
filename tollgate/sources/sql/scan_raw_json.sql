WITH $line_records
SELECT run_date, $record_fields, corrupt_text FROM line_records
