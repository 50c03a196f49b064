-- uses: cumulative_growth
SELECT ticker, date, growth, peak, (growth - peak) / peak AS drawdown FROM (
  SELECT ticker, date, growth,
         max(growth) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM cumulative_growth WHERE growth IS NOT NULL
)
