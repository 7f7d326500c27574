WITH raw AS (FROM daily_snapshots), $refined, $batch_checks
FROM batch_checks WHERE expectation = 'column_set'
