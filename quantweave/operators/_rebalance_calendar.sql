SELECT CAST(k + 1 AS INTEGER) AS window_id,
       CAST(DATE '2015-01-01' + to_months(CAST(3 * k AS INTEGER)) AS DATE) AS train_start,
       CAST(DATE '2015-01-01' + to_months(CAST(36 + 3 * k AS INTEGER)) AS DATE) AS rebalance_date,
       CAST(least(DATE '2015-01-01' + to_months(CAST(39 + 3 * k AS INTEGER)), DATE '2025-01-01') AS DATE) AS eval_end
FROM range(0, 1000) t(k)
WHERE DATE '2015-01-01' + to_months(CAST(36 + 3 * k AS INTEGER)) < DATE '2025-01-01'
