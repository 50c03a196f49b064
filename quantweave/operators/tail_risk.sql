-- uses: daily_returns
WITH r AS (SELECT ticker, ret FROM daily_returns WHERE ret IS NOT NULL),
q AS (SELECT ticker, quantile_cont(ret, 0.05) AS q05, quantile_cont(ret, 0.01) AS q01 FROM r GROUP BY ticker),
t AS (SELECT r.ticker, avg(r.ret) AS tail FROM r JOIN q USING (ticker) WHERE r.ret <= q.q05 GROUP BY r.ticker)
SELECT q.ticker, -q.q05 AS var_95, -q.q01 AS var_99, coalesce(-t.tail, -q.q05) AS cvar_95
FROM q LEFT JOIN t USING (ticker)
