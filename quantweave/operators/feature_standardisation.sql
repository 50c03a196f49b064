-- uses: technical_features, chronological_split
WITH j AS (SELECT f.*, s.role FROM technical_features f JOIN chronological_split s USING (ticker, date)),
u AS (
  UNPIVOT j ON ma_5, ma_10, ma_20, ma_50, rsi, macd, macd_signal, macd_hist, bb_upper, bb_lower, bb_width, bb_position,
              momentum_5, momentum_10, momentum_20, volatility_10, volatility_20
  INTO NAME feature VALUE value
),
st AS (
  SELECT ticker, feature, avg(value) FILTER (WHERE role = 'train') AS m, stddev_pop(value) FILTER (WHERE role = 'train') AS s
  FROM u GROUP BY ALL
),
k AS (SELECT DISTINCT ticker, date FROM j),
names AS (SELECT DISTINCT feature FROM u)
SELECT k.ticker, k.date, names.feature,
       (coalesce(u.value, st.m) - st.m) / CASE WHEN st.s < 1e-12 THEN 1 ELSE st.s END AS scaled
FROM k CROSS JOIN names
LEFT JOIN u ON u.ticker = k.ticker AND u.date = k.date AND u.feature = names.feature
LEFT JOIN st ON st.ticker = k.ticker AND st.feature = names.feature
