-- uses: company_closes, stock_list_history
WITH versions AS (
    SELECT coalesce(current_symbol, h.symbol) AS symbol, valid_from, valid_to
    FROM stock_list_history h ASOF LEFT JOIN symbol_lineage l ON h.symbol = l.symbol AND valid_from <= ex_date
), months AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month, arg_max(price, date) AS price
    FROM company_closes GROUP BY ALL
), returns AS (
    SELECT m.month, m.price / p.price - 1 AS move,
           EXISTS (FROM versions v
                   WHERE v.symbol = m.symbol AND valid_from <= m.month
                     AND coalesce(m.month < valid_to, true)) AS listed,
           m.symbol IN (SELECT symbol FROM versions WHERE valid_to IS NULL) AS survives
    FROM months m JOIN months p ON p.symbol = m.symbol AND p.month = m.month - INTERVAL 1 MONTH
)
SELECT month, count(*) FILTER (listed) AS listed_count, avg(move) FILTER (listed) AS listed_return,
       count(*) FILTER (survives) AS survivor_count, avg(move) FILTER (survives) AS survivor_return,
       survivor_return - listed_return AS bias
FROM returns GROUP BY month
