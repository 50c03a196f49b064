-- uses: daily_prices
WITH RECURSIVE p AS (
  SELECT ticker, date, price, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM daily_prices
),
e AS (
  SELECT ticker, date, rn, price AS ema_12, price AS ema_26, 0.0::DOUBLE AS macd_signal FROM p WHERE rn = 1
  UNION ALL
  SELECT p.ticker, p.date, p.rn,
         (2.0 / 13) * p.price + (1 - 2.0 / 13) * e.ema_12,
         (2.0 / 27) * p.price + (1 - 2.0 / 27) * e.ema_26,
         (2.0 / 10) * (((2.0 / 13) * p.price + (1 - 2.0 / 13) * e.ema_12)
                       - ((2.0 / 27) * p.price + (1 - 2.0 / 27) * e.ema_26))
           + (1 - 2.0 / 10) * e.macd_signal
  FROM e JOIN p ON p.ticker = e.ticker AND p.rn = e.rn + 1
)
SELECT ticker, date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal,
       (ema_12 - ema_26) - macd_signal AS macd_hist
FROM e
