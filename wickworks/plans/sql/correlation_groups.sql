-- uses: stock_correlations
WITH RECURSIVE links AS (SELECT symbol, peer FROM stock_correlations WHERE round(correlation, 9) >= 0.8),
reach(symbol, member) AS (
    SELECT symbol, symbol FROM stocks SEMI JOIN archive_days USING (symbol)
    UNION
    SELECT r.symbol, peer FROM reach r JOIN links ON links.symbol = member
)
SELECT symbol, industry, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS link_count
FROM reach JOIN stocks USING (symbol) GROUP BY symbol, industry
