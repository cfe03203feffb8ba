-- uses: archive_days
WITH bars AS (
    SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start, arg_min(open, date)::FLOAT AS open,
           max(high)::FLOAT AS high, min(low)::FLOAT AS low, arg_max(close, date)::FLOAT AS close,
           sum(volume)::BIGINT AS volume, count(*)::INT AS day_count
    FROM archive_days, (SELECT unnest(['week', 'month', 'quarter', 'year']) AS grain) GROUP BY ALL
)
SELECT *, lag(close) OVER (PARTITION BY symbol, grain ORDER BY period_start) AS prev_close,
       (close::DOUBLE - open) / open AS percentage_change
FROM bars
