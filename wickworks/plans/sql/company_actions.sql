-- uses: symbol_lineage
SELECT a.* REPLACE (coalesce(current_symbol, a.symbol) AS symbol)
FROM corporate_actions a ASOF LEFT JOIN symbol_lineage l ON a.symbol = l.symbol AND a.ex_date <= l.ex_date
