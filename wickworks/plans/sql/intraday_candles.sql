-- uses: minute_bars
SELECT symbol, width_minutes,
       time_bucket(to_minutes(width_minutes), datetime, TIMESTAMP '2000-01-03 03:45:00') AS candle_start,
       first(open ORDER BY datetime, row_id) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY datetime, row_id) AS close, sum(volume::DOUBLE) AS volume, count(*) AS bar_count
FROM minute_bars, (SELECT unnest([5, 15, 60]) AS width_minutes) GROUP BY ALL
