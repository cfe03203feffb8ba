-- uses: daily_summary
SELECT industry, date, count(*) AS stock_count, avg(open) AS avg_open, avg(close) AS avg_close,
       avg_close - avg_open AS absolute_change,
       CASE WHEN avg_open = 0 THEN 0 ELSE (avg_close - avg_open) / avg_open END AS percentage_change
FROM daily_summary JOIN stocks USING (symbol)
WHERE open IS NOT NULL AND close IS NOT NULL GROUP BY industry, date
