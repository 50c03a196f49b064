-- uses: portfolio_daily_returns, daily_returns
WITH r AS (
  SELECT p.portfolio_id, p.date, p.port_ret AS r, coalesce(f.risk_free_rate, 0.04) AS rf
  FROM portfolio_daily_returns p LEFT JOIN portfolios f USING (portfolio_id)
),
m AS (SELECT date, ret AS m FROM daily_returns WHERE ticker = 'MKX' AND ret IS NOT NULL),
mm AS (SELECT avg(m) AS mean_m FROM m),
dd AS (
  SELECT *, (v - max(v) OVER (PARTITION BY portfolio_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
            / max(v) OVER (PARTITION BY portfolio_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dd
  FROM (SELECT portfolio_id, date, r, rf, product(1 + r) OVER (PARTITION BY portfolio_id ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v FROM r)
),
q AS (SELECT portfolio_id, quantile_cont(r, 0.05) AS q05, quantile_cont(r, 0.01) AS q01 FROM r GROUP BY ALL),
a AS (
  SELECT d.portfolio_id, any_value(d.rf) AS rf, avg(d.r - d.rf / 252) AS me,
         stddev_pop(d.r - d.rf / 252) AS se, stddev_pop(least(d.r - d.rf / 252, 0)) AS sd,
         avg(d.r) AS mean_r, min(d.dd) AS mdd, product(1 + d.r) AS growth, stddev_pop(d.r) AS sr
  FROM dd d JOIN q USING (portfolio_id) GROUP BY d.portfolio_id
),
t AS (SELECT r.portfolio_id, avg(r.r) AS tail FROM r JOIN q USING (portfolio_id) WHERE r.r <= q.q05 GROUP BY ALL),
c AS (
  SELECT r.portfolio_id, count(*) AS n, covar_samp(r.r, m.m) AS cv, var_pop(m.m) AS vm,
         avg(r.r - m.m) AS ma, stddev_pop(r.r - m.m) AS sa
  FROM r JOIN m USING (date) GROUP BY ALL
),
b AS (
  SELECT a.*, q.q05, q.q01, t.tail, c.ma, c.sa,
         CASE WHEN coalesce(c.n, 0) < 2 OR c.vm < 1e-12 THEN 1.0 ELSE c.cv / c.vm END AS beta
  FROM a JOIN q USING (portfolio_id) LEFT JOIN t USING (portfolio_id) LEFT JOIN c USING (portfolio_id)
)
SELECT portfolio_id,
  round(CASE WHEN se < 1e-12 THEN 0 ELSE 252 * me / (sqrt(252) * se) END, 4) AS sharpe,
  round(CASE WHEN sd < 1e-12 THEN 0 ELSE 252 * me / (sqrt(252) * sd) END, 4) AS sortino,
  round(CASE WHEN sa IS NULL OR sa < 1e-12 THEN 0 ELSE sqrt(252) * ma / sa END, 4) AS info_ratio,
  round(beta, 4) AS beta,
  round(252 * mean_r - (rf + beta * (252 * mm.mean_m - rf)), 4) AS alpha,
  round(-q05 * 100, 4) AS var_95_pct,
  round(-q01 * 100, 4) AS var_99_pct,
  round(coalesce(-tail, -q05) * 100, 4) AS cvar_95_pct,
  round(mdd * 100, 2) AS max_drawdown_pct,
  round((growth - 1) * 100, 2) AS total_return_pct,
  round(sr * sqrt(252) * 100, 2) AS annual_vol_pct
FROM b, mm
