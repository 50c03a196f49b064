-- uses: benchmark_excess_returns
SELECT ticker, count(*) AS n_common,
       CASE WHEN stddev_pop(active) < 1e-12 THEN 0 ELSE sqrt(252) * avg(active) / stddev_pop(active) END AS info_ratio
FROM benchmark_excess_returns GROUP BY ticker
