-- uses: daily_summary
SELECT date, CASE WHEN percentage_change > 0 THEN 'gainer' ELSE 'loser' END AS side,
       row_number() OVER (PARTITION BY date, side ORDER BY abs(percentage_change) DESC, symbol)::INT AS mover_rank,
       symbol, company_name, industry, close, percentage_change
FROM daily_summary JOIN stocks USING (symbol)
WHERE open > 0 AND close > 0 AND percentage_change <> 0
QUALIFY mover_rank <= 10
