-- uses: archive_days
WITH RECURSIVE moves AS (
    SELECT symbol, date, n, greatest(close - prev_close, 0) AS gain, greatest(prev_close - close, 0) AS loss,
           greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS spread
    FROM archive_days WHERE n > 1
), walk(symbol, date, n, gain, loss, spread) AS (
    SELECT symbol, max(date), max(n), avg(gain), avg(loss), avg(spread)
    FROM moves WHERE n <= 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT m.symbol, m.date, m.n, (13 * w.gain + m.gain) / 14, (13 * w.loss + m.loss) / 14,
           (13 * w.spread + m.spread) / 14
    FROM walk w JOIN moves m ON m.symbol = w.symbol AND m.n = w.n + 1
)
SELECT symbol, date, CASE WHEN loss = 0 THEN 100 ELSE 100 * gain / (gain + loss) END AS smoothed_rsi,
       spread AS smoothed_atr
FROM walk
