-- uses: _clean_rebalances
WITH h AS (
  SELECT portfolio_id, strategy, rebalance_date,
         lag(rebalance_date) OVER (PARTITION BY portfolio_id, strategy ORDER BY rebalance_date) AS prev_date
  FROM (SELECT DISTINCT portfolio_id, strategy, rebalance_date FROM _clean_rebalances)
),
pairs AS (
  SELECT h.portfolio_id, h.strategy, h.rebalance_date, h.prev_date, c.ticker, c.weight AS cur, 0.0 AS prev
  FROM h JOIN _clean_rebalances c USING (portfolio_id, strategy, rebalance_date) WHERE h.prev_date IS NOT NULL
  UNION ALL
  SELECT h.portfolio_id, h.strategy, h.rebalance_date, h.prev_date, c.ticker, 0.0, c.weight
  FROM h JOIN _clean_rebalances c ON c.portfolio_id = h.portfolio_id AND c.strategy = h.strategy AND c.rebalance_date = h.prev_date
)
SELECT portfolio_id, strategy, rebalance_date, prev_date, sum(d) AS turnover FROM (
  SELECT portfolio_id, strategy, rebalance_date, prev_date, ticker, abs(sum(cur) - sum(prev)) AS d FROM pairs GROUP BY ALL
) GROUP BY ALL
