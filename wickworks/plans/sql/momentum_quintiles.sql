-- uses: month_closes
WITH scored AS (
    SELECT m.month, p.close / q.close - 1 AS score, m.close / p.close - 1 AS holding,
           5 * (row_number() OVER (PARTITION BY m.month ORDER BY score, m.symbol) - 1)
               // count(*) OVER (PARTITION BY m.month) + 1 AS quintile
    FROM month_closes m
    JOIN month_closes p ON p.symbol = m.symbol AND p.month = m.month - INTERVAL 1 MONTH
    JOIN month_closes q ON q.symbol = m.symbol AND q.month = m.month - INTERVAL 7 MONTH
)
SELECT month, quintile::INT AS quintile, count(*) AS stock_count, avg(score) AS mean_score, avg(holding) AS mean_return
FROM scored GROUP BY ALL
