-- uses: minute_bars
WITH kept AS (
    SELECT * FROM minute_bars QUALIFY row_number() OVER (PARTITION BY symbol, datetime ORDER BY row_id DESC) = 1
), moves AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY datetime) AS prev_close,
           coalesce(close::DOUBLE - prev_close, 0) AS change
    FROM kept
)
SELECT symbol, datetime, close, prev_close,
       avg(close) OVER (history ROWS 50 PRECEDING) AS moving_average,
       CASE WHEN min(change) OVER short >= 0 THEN 100
            ELSE 100 * sum(greatest(change, 0)) OVER short / sum(abs(change)) OVER short END AS rsi_14,
       avg(close) OVER band + 2 * stddev_samp(close) OVER band AS bollinger_upper,
       avg(close) OVER band - 2 * stddev_samp(close) OVER band AS bollinger_lower,
       avg(greatest(high::DOUBLE - low, abs(high::DOUBLE - prev_close), abs(low::DOUBLE - prev_close)))
           OVER short AS atr,
       sum(sign(change) * coalesce(volume::DOUBLE, 0)) OVER history AS obv
FROM moves
WINDOW history AS (PARTITION BY symbol ORDER BY datetime),
       short AS (PARTITION BY symbol ORDER BY datetime ROWS 13 PRECEDING),
       band AS (PARTITION BY symbol ORDER BY datetime ROWS 19 PRECEDING)
