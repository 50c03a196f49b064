-- uses: daily_prices
WITH b AS (
  SELECT portfolio_id,
         CASE WHEN benchmark IS NULL OR trim(benchmark) = '' THEN 'MKX' ELSE upper(trim(benchmark)) END AS benchmark
  FROM portfolios
)
SELECT b.portfolio_id, d.date, b.benchmark, d.price
FROM b JOIN daily_prices d ON d.ticker = b.benchmark
