-- uses: _clean_rebalances
WITH s AS (SELECT * FROM _clean_rebalances WHERE strategy IN ('mv', 'ml_mv')),
paired AS (SELECT portfolio_id, rebalance_date FROM s GROUP BY ALL HAVING count(DISTINCT strategy) = 2),
w AS (
  SELECT portfolio_id, rebalance_date, ticker,
         coalesce(sum(weight) FILTER (WHERE strategy = 'mv'), 0) AS mv,
         coalesce(sum(weight) FILTER (WHERE strategy = 'ml_mv'), 0) AS ml
  FROM s JOIN paired USING (portfolio_id, rebalance_date) GROUP BY ALL
),
v AS (
  SELECT upper(trim(ticker)) AS ticker, view_id, as_of, view, confidence, submitted_at FROM analyst_views
  WHERE view IS NOT NULL AND NOT isnan(view) AND confidence IS NOT NULL AND confidence >= 0 AND confidence <= 1
),
d AS (SELECT DISTINCT rebalance_date FROM w),
cv AS (
  SELECT d.rebalance_date, v.ticker, v.confidence
  FROM d JOIN v ON v.as_of <= d.rebalance_date AND CAST(timezone('UTC', v.submitted_at) AS DATE) <= d.rebalance_date
  QUALIFY row_number() OVER (PARTITION BY d.rebalance_date, v.ticker ORDER BY v.as_of DESC, v.submitted_at DESC, v.view_id DESC) = 1
),
b AS (
  SELECT w.*, greatest(coalesce(cv.confidence, 0.05), 0.05) AS c
  FROM w LEFT JOIN cv USING (rebalance_date, ticker)
),
a AS (
  SELECT b.*, least(greatest(2 * avg(c) OVER (PARTITION BY portfolio_id, rebalance_date), 0.15), 0.50) AS a FROM b
),
bl AS (
  SELECT a.portfolio_id, a.rebalance_date, a.ticker, a.a * a.ml + (1 - a.a) * a.mv AS blend,
         coalesce(p.min_weight, 0.01) AS lo, coalesce(p.max_weight, 0.25) AS hi
  FROM a LEFT JOIN portfolios p USING (portfolio_id)
)
SELECT portfolio_id, rebalance_date, ticker, blend,
       least(greatest(blend, lo), hi) / sum(least(greatest(blend, lo), hi)) OVER (PARTITION BY portfolio_id, rebalance_date) AS weight
FROM bl
