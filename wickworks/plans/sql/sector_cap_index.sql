-- uses: adjusted_prices
WITH caps AS (
    SELECT *, close::DOUBLE * (SELECT first(shares_outstanding ORDER BY effective_date DESC, filing_id DESC)
                               FROM share_counts f
                               WHERE f.symbol = d.symbol AND effective_date <= d.date AND shares_outstanding > 0) AS cap
    FROM adjusted_prices d
), moves AS (
    SELECT symbol, date, adjusted_close / lag(adjusted_close) OVER history - 1 AS move, lag(cap) OVER history AS weight
    FROM caps WINDOW history AS (PARTITION BY symbol ORDER BY date)
)
SELECT industry, date, count(*) AS stock_count, sum(move * weight) / sum(weight) AS index_return,
       1000 * product(1 + index_return) OVER (PARTITION BY industry ORDER BY date) AS index_level
FROM moves JOIN stocks USING (symbol) WHERE weight IS NOT NULL GROUP BY industry, date
