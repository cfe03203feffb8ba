-- uses: archive_indicators
WITH RECURSIVE setups AS (
    SELECT symbol, date, n, close, close - 3 * atr AS stop,
           n > 20 AND close > max(close) OVER (PARTITION BY symbol ORDER BY date
                                               ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS breakout
    FROM archive_indicators
), walk(symbol, n, entry, last_stop, exited) AS (
    SELECT symbol, n, NULL::BIGINT, NULL::DOUBLE, false FROM setups WHERE n = 1
    UNION ALL
    SELECT s.symbol, s.n,
           CASE WHEN entry IS NOT NULL AND NOT exited THEN entry WHEN breakout THEN s.n END,
           CASE WHEN entry IS NULL OR exited THEN stop WHEN close < last_stop - 1e-6 THEN last_stop
                ELSE greatest(last_stop, stop) END,
           entry IS NOT NULL AND NOT exited AND close < last_stop - 1e-6
    FROM walk w JOIN setups s ON s.symbol = w.symbol AND s.n = w.n + 1
), trades AS (
    SELECT symbol, entry, max(n) FILTER (exited) AS exit, arg_max(last_stop, n) AS last_stop
    FROM walk WHERE entry IS NOT NULL GROUP BY ALL
)
SELECT t.symbol, a.date AS entry_date, a.close::FLOAT AS entry_close, b.date AS exit_date, b.close::FLOAT AS exit_close,
       b.close / a.close - 1 AS trade_return, last_stop
FROM trades t JOIN setups a ON a.symbol = t.symbol AND a.n = entry
LEFT JOIN setups b ON b.symbol = t.symbol AND b.n = exit
