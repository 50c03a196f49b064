-- uses: benchmark_excess_returns
SELECT ticker,
       CASE WHEN count(*) >= 2 AND var_samp(ret) > 0 AND var_samp(bench_ret) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(ret, bench_ret) / sqrt(var_samp(ret) * var_samp(bench_ret)))) END AS correlation
FROM benchmark_excess_returns GROUP BY ticker
