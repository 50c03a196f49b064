-- uses: technical_features
WITH l AS (
  SELECT ticker, date, complete, lead(price, 5) OVER (PARTITION BY ticker ORDER BY date) / price - 1 AS label
  FROM technical_features
),
n AS (
  SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS i, count(*) OVER (PARTITION BY ticker) AS n
  FROM l WHERE complete AND label IS NOT NULL
),
k AS (SELECT *, CASE WHEN n < 180 THEN greatest(2, least(5, n // 60)) ELSE 5 END AS k FROM n),
t AS (SELECT *, n // (k + 1) AS t FROM k),
f AS (SELECT t.*, CAST(g.fold AS INTEGER) AS fold FROM t, LATERAL (SELECT range AS fold FROM range(0, t.k)) g WHERE t.t > 0)
SELECT ticker, fold, date, CASE WHEN i < n - (k - fold) * t THEN 'train' ELSE 'test' END AS role
FROM f WHERE i < n - (k - fold - 1) * t
