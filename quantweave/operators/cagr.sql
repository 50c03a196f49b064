-- uses: daily_returns
WITH v AS (
  SELECT ticker, date,
         product(1 + coalesce(ret, 0)) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM daily_returns
),
a AS (
  SELECT ticker, count(*) AS n, arg_min(v, date) AS v1, arg_max(v, date) AS vn, max(date) - min(date) AS days
  FROM v GROUP BY ticker
)
SELECT ticker, n AS n_rows,
       CASE WHEN n < 2 OR vn <= 0 THEN 0
            ELSE pow(vn / CASE WHEN v1 <= 0 THEN 1 ELSE v1 END, 1 / greatest(1e-6, days / 365.25)) - 1 END AS cagr
FROM a
