-- uses: minute_bars
WITH days AS (
    SELECT symbol, date, first(open ORDER BY datetime, row_id) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY datetime, row_id) AS close, sum(volume::DOUBLE) AS volume
    FROM minute_bars GROUP BY symbol, date
)
SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close, close - open AS absolute_change,
       CASE WHEN open <> 0 THEN (close::DOUBLE - open) / open ELSE 0 END AS percentage_change
FROM days
