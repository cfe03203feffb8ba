-- uses: month_closes
WITH ranked AS (
    SELECT industry, m.month, count(*) AS stock_count, avg(m.close / p.close - 1) AS mean_return,
           row_number() OVER (PARTITION BY m.month ORDER BY round(mean_return, 9) DESC, industry)::INT AS sector_rank
    FROM month_closes m
    JOIN month_closes p ON p.symbol = m.symbol AND p.month = m.month - INTERVAL 1 MONTH
    JOIN stocks ON stocks.symbol = m.symbol
    GROUP BY industry, m.month
)
SELECT r.*, p.sector_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.industry = r.industry AND p.month = r.month - INTERVAL 1 MONTH
