-- Mean time per query, one column per engine.
SELECT query, avg(postgres) AS postgres, avg(mongodb) AS mongodb, avg(orioledb) AS orioledb
FROM bench_runs GROUP BY query
