WITH raw AS (FROM daily_snapshots), $refined
SELECT run_date, $ten_columns FROM refined
