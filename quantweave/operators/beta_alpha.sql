-- uses: daily_returns
WITH r AS (SELECT ticker, date, ret FROM daily_returns WHERE ret IS NOT NULL),
m AS (SELECT date, ret AS m FROM r WHERE ticker = 'MKX'),
mm AS (SELECT avg(m) AS mean_m FROM m),
c AS (SELECT r.ticker, count(*) AS n, covar_samp(r.ret, m.m) AS cv, var_pop(m.m) AS vm FROM r JOIN m USING (date) GROUP BY r.ticker),
o AS (SELECT ticker, avg(ret) AS mean_r FROM r GROUP BY ticker),
b AS (
  SELECT o.ticker, o.mean_r,
         CASE WHEN coalesce(c.n, 0) < 2 OR c.vm < 1e-12 THEN 1.0 ELSE c.cv / c.vm END AS beta
  FROM o LEFT JOIN c USING (ticker)
)
SELECT ticker, beta, 252 * mean_r - (0.04 + beta * (252 * mm.mean_m - 0.04)) AS alpha FROM b, mm
