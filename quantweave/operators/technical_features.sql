-- uses: moving_averages, rsi_14, ema_macd, bollinger_bands, momentum, rolling_volatility
SELECT m.ticker, m.date, m.price, m.ma_5, m.ma_10, m.ma_20, m.ma_50, r.rsi,
       e.macd, e.macd_signal, e.macd_hist, b.bb_upper, b.bb_lower, b.bb_width, b.bb_position,
       o.momentum_5, o.momentum_10, o.momentum_20, v.volatility_10, v.volatility_20,
       (m.ma_5 IS NOT NULL AND m.ma_10 IS NOT NULL AND m.ma_20 IS NOT NULL AND m.ma_50 IS NOT NULL
        AND r.rsi IS NOT NULL AND e.macd IS NOT NULL AND e.macd_signal IS NOT NULL AND e.macd_hist IS NOT NULL
        AND b.bb_upper IS NOT NULL AND b.bb_lower IS NOT NULL AND b.bb_width IS NOT NULL AND b.bb_position IS NOT NULL
        AND o.momentum_5 IS NOT NULL AND o.momentum_10 IS NOT NULL AND o.momentum_20 IS NOT NULL
        AND v.volatility_10 IS NOT NULL AND v.volatility_20 IS NOT NULL) AS complete
FROM moving_averages m
JOIN rsi_14 r USING (ticker, date)
JOIN ema_macd e USING (ticker, date)
JOIN bollinger_bands b USING (ticker, date)
JOIN momentum o USING (ticker, date)
JOIN rolling_volatility v USING (ticker, date)
