-- uses: cumulative_growth
SELECT ticker, date, (growth - 1) * 100 AS gain_pct,
       (arg_max(growth, date) OVER (PARTITION BY ticker) - 1) * 100 AS final_gain_pct
FROM cumulative_growth WHERE growth IS NOT NULL
