-- uses: feed_bars
SELECT symbol, datetime, (sum(volume) OVER so_far)::BIGINT AS cumulative_volume,
       sum((high::DOUBLE + low + close) / 3 * volume) OVER so_far / nullif(cumulative_volume, 0) AS vwap,
       max(high) OVER so_far AS day_high, min(low) OVER so_far AS day_low
FROM feed_bars WINDOW so_far AS (PARTITION BY symbol, date ORDER BY datetime)
