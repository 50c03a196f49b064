-- uses: net_of_cost_equity_curves
WITH r AS (
  SELECT c.portfolio_id, c.strategy, c.date, c.value,
         coalesce(c.value / lag(c.value) OVER (PARTITION BY c.portfolio_id, c.strategy ORDER BY c.date) - 1, 0) AS r,
         max(c.value) OVER (PARTITION BY c.portfolio_id, c.strategy ORDER BY c.date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak,
         coalesce(p.risk_free_rate, 0.04) AS rf
  FROM net_of_cost_equity_curves c LEFT JOIN portfolios p USING (portfolio_id)
),
q AS (SELECT portfolio_id, strategy, quantile_cont(r, 0.05) AS q05 FROM r GROUP BY ALL),
t AS (
  SELECT r.portfolio_id, r.strategy, avg(r.r) AS tail
  FROM r JOIN q USING (portfolio_id, strategy) WHERE r.r <= q.q05 GROUP BY ALL
),
a AS (
  SELECT portfolio_id, strategy, count(*) AS n, arg_min(value, date) AS v1, arg_max(value, date) AS vn,
         max(date) - min(date) AS days, stddev_pop(r) AS sr, avg(r - rf / 252) AS me,
         stddev_pop(r - rf / 252) AS se, stddev_pop(least(r - rf / 252, 0)) AS sd, min((value - peak) / peak) AS mdd
  FROM r GROUP BY ALL
),
c AS (
  SELECT a.*, CASE WHEN n < 2 OR vn <= 0 THEN 0
                   ELSE pow(vn / CASE WHEN v1 <= 0 THEN 1 ELSE v1 END, 1 / greatest(1e-6, days / 365.25)) - 1 END AS cagr
  FROM a
)
SELECT c.portfolio_id, c.strategy, c.cagr, c.cagr - m.cagr AS excess_cagr, 100 * (c.vn / c.v1 - 1) AS total_gain_pct,
       sqrt(252) * c.sr AS annual_vol,
       CASE WHEN c.se < 1e-12 THEN 0 ELSE 252 * c.me / (sqrt(252) * c.se) END AS sharpe,
       CASE WHEN c.sd < 1e-12 THEN 0 ELSE 252 * c.me / (sqrt(252) * c.sd) END AS sortino,
       c.mdd AS max_drawdown, coalesce(-t.tail, -q.q05) AS cvar_95
FROM c JOIN q USING (portfolio_id, strategy) LEFT JOIN t USING (portfolio_id, strategy)
LEFT JOIN c m ON m.portfolio_id = c.portfolio_id AND m.strategy = 'market'
