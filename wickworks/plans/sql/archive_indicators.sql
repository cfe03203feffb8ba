-- uses: archive_days
SELECT *, avg(close) OVER (history ROWS 50 PRECEDING) AS average,
       CASE WHEN min(close - prev_close) OVER fortnight < 0
            THEN 100 * sum(greatest(close - prev_close, 0)) OVER fortnight / sum(abs(close - prev_close)) OVER fortnight
            ELSE 100 END AS rsi,
       avg(close) OVER band AS middle, 2 * stddev_samp(close) OVER band AS reach,
       avg(greatest(high - low, abs(high - prev_close), abs(low - prev_close))) OVER fortnight AS atr,
       (sum(coalesce(sign(close - prev_close) * volume, 0)) OVER history)::BIGINT AS obv
FROM archive_days
WINDOW history AS (PARTITION BY symbol ORDER BY date),
       fortnight AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING),
       band AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
