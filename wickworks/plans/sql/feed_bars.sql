WITH corrected AS (
    SELECT * FROM bar_feed QUALIFY row_number() OVER (PARTITION BY symbol, datetime ORDER BY msg_id DESC) = 1
)
SELECT symbol, make_timestamp(epoch_us(datetime)) AS datetime, make_timestamp(epoch_us(datetime))::DATE AS date,
       open, high, low, close, greatest(coalesce(volume, 0), 0) AS volume
FROM corrected
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
  AND open > 0 AND high > 0 AND low > 0 AND close > 0
