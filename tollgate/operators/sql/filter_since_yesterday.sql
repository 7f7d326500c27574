SELECT unnest(original)
FROM (SELECT original, run_date, $parsed_times FROM daily_snapshots original)
WHERE published_date > strptime(run_date, '%Y%m%d') - INTERVAL 1 DAY
