-- One valid row per symbol and date; n numbers a symbol's days from 1.
WITH restated AS (
    SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY row_id DESC) = 1
)
SELECT symbol, date, open::DOUBLE AS open, high::DOUBLE AS high, low::DOUBLE AS low, close::DOUBLE AS close,
       greatest(coalesce(volume, 0), 0) AS volume,
       lag(close::DOUBLE) OVER history AS prev_close,
       row_number() OVER history AS n
FROM restated
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
  AND open > 0 AND high > 0 AND low > 0 AND close > 0
WINDOW history AS (PARTITION BY symbol ORDER BY date)
