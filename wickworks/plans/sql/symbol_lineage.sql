WITH RECURSIVE renames AS (
    SELECT symbol, ex_date, arg_max(new_symbol, action_id) AS new_symbol
    FROM corporate_actions WHERE kind = 'rename' AND new_symbol <> '' GROUP BY ALL
), walk(symbol, ex_date, new_symbol, current_symbol, last_ex_date, rename_count) AS (
    SELECT *, new_symbol, ex_date, 1 FROM renames
    UNION ALL
    SELECT w.symbol, w.ex_date, w.new_symbol, r.new_symbol, r.ex_date, rename_count + 1
    FROM walk w JOIN renames r ON r.symbol = current_symbol AND r.ex_date > last_ex_date
    QUALIFY row_number() OVER (PARTITION BY w.symbol, w.ex_date ORDER BY r.ex_date) = 1
)
SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY symbol, ex_date ORDER BY rename_count DESC) = 1
