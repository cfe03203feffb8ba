-- uses: archive_days
WITH RECURSIVE walk(symbol, date, n, ema_12, ema_26, macd_signal) AS (
    SELECT symbol, date, n, close, close, 0::DOUBLE FROM archive_days WHERE n = 1
    UNION ALL
    SELECT d.symbol, d.date, d.n, ema_12 + (close - ema_12) * 2 / 13 AS fast,
           ema_26 + (close - ema_26) * 2 / 27 AS slow,
           macd_signal + (fast - slow - macd_signal) * 2 / 10
    FROM walk w JOIN archive_days d ON d.symbol = w.symbol AND d.n = w.n + 1
)
SELECT symbol, date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal, ema_12 - ema_26 - macd_signal AS histogram
FROM walk
