-- uses: archive_days, symbol_lineage
WITH attached AS (
    SELECT coalesce(current_symbol, d.symbol) AS company, d.*
    FROM archive_days d ASOF LEFT JOIN symbol_lineage l ON d.symbol = l.symbol AND d.date < l.ex_date
    QUALIFY row_number() OVER (PARTITION BY company, date ORDER BY coalesce(rename_count, 0), d.symbol) = 1
)
SELECT company AS symbol, date, symbol AS traded_as, COLUMNS('^(open|high|low|close)$')::FLOAT, volume,
       lag(close::FLOAT) OVER (PARTITION BY company ORDER BY date) AS prev_close
FROM attached
