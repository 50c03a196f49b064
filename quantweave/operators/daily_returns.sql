-- uses: daily_prices
WITH cal AS (SELECT date, row_number() OVER (ORDER BY date) AS di FROM (SELECT DISTINCT date FROM daily_prices)),
p AS (SELECT d.ticker, c.di, d.price FROM daily_prices d JOIN cal c USING (date)),
b AS (SELECT ticker, min(di) AS lo, max(di) AS hi FROM p GROUP BY ticker),
g AS (SELECT b.ticker, c.date, c.di FROM b JOIN cal c ON c.di > b.lo AND c.di <= b.hi)
SELECT g.ticker, g.date, cur.price / prev.price - 1 AS ret
FROM g
LEFT JOIN p cur ON cur.ticker = g.ticker AND cur.di = g.di
LEFT JOIN p prev ON prev.ticker = g.ticker AND prev.di = g.di - 1
