-- uses: daily_returns
SELECT industry, date, avg(daily_return) AS daily_return FROM daily_returns JOIN stocks USING (symbol) GROUP BY ALL
