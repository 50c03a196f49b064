-- uses: daily_returns
WITH b AS (SELECT date, ret AS bench_ret FROM daily_returns WHERE ticker = 'MKX' AND ret IS NOT NULL)
SELECT r.ticker, r.date, r.ret, b.bench_ret, r.ret - b.bench_ret AS active
FROM daily_returns r JOIN b USING (date) WHERE r.ret IS NOT NULL
