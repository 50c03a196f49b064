-- uses: technical_features
WITH l AS (
  SELECT ticker, date, complete, lead(price, 60) OVER (PARTITION BY ticker ORDER BY date) / price - 1 AS label
  FROM technical_features
),
n AS (
  SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS i, count(*) OVER (PARTITION BY ticker) AS n
  FROM l WHERE complete AND label IS NOT NULL
)
SELECT ticker, date, CAST(i AS INTEGER) AS row_number,
       CASE WHEN i <= floor(0.8 * n) - 60 THEN 'train' WHEN i <= floor(0.8 * n) THEN 'gap' ELSE 'test' END AS role
FROM n
