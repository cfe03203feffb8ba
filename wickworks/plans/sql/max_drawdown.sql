-- uses: archive_days
WITH falls AS (
    SELECT symbol, date, n,
           1 - close / max(close) OVER (PARTITION BY symbol ORDER BY date) AS drawdown FROM archive_days
), worst AS (
    SELECT symbol, max(drawdown) AS max_drawdown,
           first(date ORDER BY drawdown DESC, date) FILTER (drawdown > 0) AS trough_date
    FROM falls GROUP BY symbol
), spells AS (
    SELECT symbol, count(*) AS days
    FROM (SELECT symbol, n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS run FROM falls WHERE drawdown > 0)
    GROUP BY symbol, run
)
SELECT symbol, max_drawdown,
       (SELECT max(date) FROM falls f WHERE f.symbol = w.symbol AND drawdown = 0 AND date < trough_date) AS peak_date,
       trough_date,
       (SELECT min(date) FROM falls f WHERE f.symbol = w.symbol AND drawdown = 0 AND date > trough_date)
           AS recovery_date,
       coalesce((SELECT max(days) FROM spells s WHERE s.symbol = w.symbol), 0)::INT AS longest_underwater
FROM worst w
