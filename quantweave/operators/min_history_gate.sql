-- uses: technical_features
WITH l AS (
  SELECT ticker, date, complete, lead(price, 60) OVER (PARTITION BY ticker ORDER BY date) / price - 1 AS label
  FROM technical_features
)
SELECT ticker, count(*) AS n_prices, count(*) FILTER (WHERE complete AND label IS NOT NULL) AS n_labelled,
       count(*) >= 50 AS signal_ok, count(*) FILTER (WHERE complete AND label IS NOT NULL) >= 50 AS model_ok
FROM l GROUP BY ticker
