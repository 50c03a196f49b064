-- uses: _clean_rebalances, rebalance_turnover
WITH k AS (SELECT DISTINCT portfolio_id, strategy FROM _clean_rebalances),
t AS (
  SELECT portfolio_id, strategy, list(turnover ORDER BY rebalance_date) AS turnovers, sum(turnover) AS tot, count(*) AS n
  FROM rebalance_turnover GROUP BY ALL
)
SELECT k.portfolio_id, k.strategy,
       round(coalesce(t.tot, 0), 4) AS total_turnover,
       round(coalesce(t.tot, 0) * coalesce(p.slippage, 0.001) * 100, 4) AS total_cost_pct,
       round(CASE WHEN coalesce(t.n, 0) > 0 THEN t.tot / t.n ELSE 0 END, 4) AS avg_turnover,
       CAST(coalesce(t.n, 0) AS INTEGER) AS n_rebalances,
       coalesce(t.turnovers, []::DOUBLE[]) AS turnovers
FROM k LEFT JOIN t USING (portfolio_id, strategy) LEFT JOIN portfolios p USING (portfolio_id)
