-- uses: daily_returns
WITH known AS (SELECT symbol, industry, date, daily_return AS move FROM daily_returns JOIN stocks USING (symbol))
SELECT a.symbol, b.symbol AS peer, industry, corr(a.move, b.move) AS correlation, count(*)::INT AS date_count
FROM known a JOIN known b USING (industry, date) WHERE a.symbol <> b.symbol
GROUP BY ALL HAVING count(*) >= 60 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
