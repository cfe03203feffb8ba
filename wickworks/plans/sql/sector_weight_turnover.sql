-- uses: daily_summary
SELECT symbol, date, industry, close * volume AS turnover,
       sum(turnover) OVER (PARTITION BY industry, date) AS sector_turnover,
       turnover / nullif(sector_turnover, 0) AS weight
FROM daily_summary JOIN stocks USING (symbol)
