-- uses: daily_summary
WITH moves AS (
    SELECT *, coalesce(close::DOUBLE - prev_close, 0) AS change,
           greatest(high::DOUBLE - low, abs(high::DOUBLE - prev_close), abs(low::DOUBLE - prev_close)) AS true_range
    FROM daily_summary
)
SELECT * EXCLUDE (change),
       avg(close) OVER (history ROWS 50 PRECEDING) AS moving_average,
       CASE WHEN min(change) OVER fortnight >= 0 THEN 100
            ELSE 100 * sum(greatest(change, 0)) OVER fortnight / sum(abs(change)) OVER fortnight END AS rsi_14,
       avg(close) OVER band + 2 * stddev_samp(close) OVER band AS bollinger_upper,
       avg(close) OVER band - 2 * stddev_samp(close) OVER band AS bollinger_lower,
       avg(true_range) OVER fortnight AS atr,
       sum(sign(change) * coalesce(volume, 0)) OVER history AS obv
FROM moves
WINDOW history AS (PARTITION BY symbol ORDER BY date),
       fortnight AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING),
       band AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
