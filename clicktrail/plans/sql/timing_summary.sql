-- Runs, mean and sample standard deviation per query and engine; nulls skipped.
SELECT query, engine, count(seconds) AS runs, avg(seconds) AS mean_seconds, stddev_samp(seconds) AS sd_seconds
FROM (
    SELECT query, 'postgres' AS engine, postgres AS seconds FROM bench_runs
    UNION ALL SELECT query, 'mongodb', mongodb FROM bench_runs
    UNION ALL SELECT query, 'orioledb', orioledb FROM bench_runs
)
WHERE seconds IS NOT NULL
GROUP BY query, engine
