WITH $line_records,
raw AS (SELECT run_date, $record_fields FROM line_records WHERE corrupt_text IS NULL),
$refined
SELECT run_date, $ten_columns FROM refined
