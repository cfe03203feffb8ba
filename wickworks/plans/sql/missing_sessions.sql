-- uses: daily_summary
WITH spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM daily_summary GROUP BY symbol),
numbered AS (SELECT date, row_number() OVER (ORDER BY date) AS session FROM trading_calendar),
missing AS (
    SELECT *, session - row_number() OVER (PARTITION BY symbol ORDER BY date) AS gap
    FROM (SELECT * FROM spans JOIN numbered ON date >= first_date WHERE date <= (SELECT max(date) FROM daily_summary))
    ANTI JOIN daily_summary USING (symbol, date)
)
SELECT symbol, min(date) AS first_missing, max(date) AS last_missing, count(*)::INT AS session_count,
       last_date <= max(date) AS ongoing
FROM missing GROUP BY symbol, last_date, gap
