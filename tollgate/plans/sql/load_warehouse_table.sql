WITH raw AS (FROM daily_snapshots), $refined, $conformed,
accepted AS (SELECT run_date FROM conformed GROUP BY run_date HAVING bool_and(null_columns = ''))
SELECT $ten_columns FROM conformed WHERE run_date = (SELECT max(run_date) FROM accepted)
UNION ALL
FROM $warehouse WHERE NOT EXISTS (FROM accepted)
