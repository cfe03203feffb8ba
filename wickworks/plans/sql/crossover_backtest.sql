-- uses: moving_average_periods
WITH positions AS (
    SELECT symbol, date, close, prev_close, f.period AS fast_period, s.period AS slow_period,
           lag(f.moving_average - s.moving_average > 1e-6, 1, false)
               OVER (PARTITION BY symbol, f.period, s.period ORDER BY date) AS held
    FROM archive_days JOIN moving_average_periods f USING (symbol, date)
    JOIN moving_average_periods s USING (symbol, date)
    WHERE f.period <= 20 AND s.period >= 50
), equities AS (
    SELECT *, held AND NOT lag(held) OVER run AS entered,
           product(CASE WHEN held THEN close / prev_close ELSE 1 END) OVER run AS equity
    FROM positions WINDOW run AS (PARTITION BY symbol, fast_period, slow_period ORDER BY date)
), peaks AS (
    SELECT *, greatest(1, max(equity) OVER (PARTITION BY symbol, fast_period, slow_period ORDER BY date)) AS peak
    FROM equities
)
SELECT symbol, fast_period, slow_period, (count(*) FILTER (held))::INT AS days_held,
       (count(*) FILTER (entered))::INT AS entry_count, arg_max(equity, date) AS final_equity,
       min(equity / peak) AS worst_ratio, arg_max(close, date) / arg_min(close, date) AS buy_hold_equity
FROM peaks GROUP BY ALL
