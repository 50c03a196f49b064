-- uses: _clean_rebalances, daily_prices
WITH cal AS (SELECT DISTINCT date FROM daily_prices),
h AS (
  SELECT portfolio_id, strategy, rebalance_date,
         lead(rebalance_date) OVER (PARTITION BY portfolio_id, strategy ORDER BY rebalance_date) AS next_date
  FROM (SELECT DISTINCT portfolio_id, strategy, rebalance_date FROM _clean_rebalances)
)
SELECT h.portfolio_id, h.strategy, c.date, r.ticker, h.rebalance_date, r.weight
FROM h JOIN cal c ON c.date > h.rebalance_date AND (h.next_date IS NULL OR c.date <= h.next_date)
JOIN _clean_rebalances r USING (portfolio_id, strategy, rebalance_date)
