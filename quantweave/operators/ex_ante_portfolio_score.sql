-- uses: holding_weights, complete_case_returns, covariance_matrix
WITH mu AS (SELECT portfolio_id, ticker, 252 * avg(ret) AS mu FROM complete_case_returns GROUP BY ALL),
v AS (
  SELECT c.portfolio_id, sum(wi.weight * c.cov * wj.weight) AS var
  FROM covariance_matrix c
  JOIN holding_weights wi ON wi.portfolio_id = c.portfolio_id AND wi.ticker = c.ticker_i
  JOIN holding_weights wj ON wj.portfolio_id = c.portfolio_id AND wj.ticker = c.ticker_j
  GROUP BY ALL
),
r AS (SELECT w.portfolio_id, sum(w.weight * mu.mu) AS er FROM holding_weights w JOIN mu USING (portfolio_id, ticker) GROUP BY ALL)
SELECT v.portfolio_id, r.er AS exp_return, sqrt(greatest(v.var, 0)) AS exp_vol,
       CASE WHEN sqrt(greatest(v.var, 0)) < 1e-12 THEN 0
            ELSE (r.er - coalesce(p.risk_free_rate, 0.04)) / sqrt(greatest(v.var, 0)) END AS sharpe
FROM v JOIN r USING (portfolio_id) LEFT JOIN portfolios p USING (portfolio_id)
