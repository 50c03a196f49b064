-- uses: daily_returns, tail_risk
WITH r AS (SELECT ticker, ret FROM daily_returns WHERE ret IS NOT NULL),
s AS (SELECT ticker, min(ret) AS lo, max(ret) AS hi FROM r GROUP BY ticker),
b AS (
  SELECT r.ticker, s.lo, s.hi,
         CASE WHEN s.hi = s.lo THEN 1 ELSE least(CAST(floor((r.ret - s.lo) / (s.hi - s.lo) * 80) AS INTEGER) + 1, 80) END AS bin
  FROM r JOIN s USING (ticker)
)
SELECT b.ticker, b.bin, any_value(b.lo) + (b.bin - 1) * (any_value(b.hi) - any_value(b.lo)) / 80 AS bin_lo,
       count(*) AS n, any_value(t.var_95) AS var_95
FROM b JOIN tail_risk t USING (ticker) GROUP BY b.ticker, b.bin
