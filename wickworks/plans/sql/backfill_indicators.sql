-- uses: daily_summary, archive_days
WITH combined AS (
    SELECT symbol, date, 'minute_files' AS origin, high::DOUBLE AS high, low::DOUBLE AS low,
           close::DOUBLE AS close, volume
    FROM daily_summary
    UNION ALL
    SELECT symbol, date, 'archive', high, low, close, volume
    FROM archive_days SEMI JOIN stocks USING (symbol) ANTI JOIN daily_summary USING (symbol, date)
), moves AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous, coalesce(close - previous, 0) AS change
    FROM combined
)
SELECT symbol, date, origin, close::FLOAT AS close, volume, previous::FLOAT AS prev_close,
       avg(close) OVER (history ROWS 50 PRECEDING) AS moving_average,
       CASE WHEN min(change) OVER fortnight >= 0 THEN 100
            ELSE 100 * sum(greatest(change, 0)) OVER fortnight / sum(abs(change)) OVER fortnight END AS rsi_14,
       avg(close) OVER band + 2 * stddev_samp(close) OVER band AS bollinger_upper,
       avg(close) OVER band - 2 * stddev_samp(close) OVER band AS bollinger_lower,
       avg(greatest(high - low, abs(high - previous), abs(low - previous))) OVER fortnight AS atr,
       sum(sign(change) * coalesce(volume, 0)) OVER history AS obv
FROM moves
WINDOW history AS (PARTITION BY symbol ORDER BY date),
       fortnight AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING),
       band AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
