-- uses: complete_case_returns
SELECT portfolio_id, date, avg(ret) AS basket_ret FROM complete_case_returns GROUP BY portfolio_id, date
