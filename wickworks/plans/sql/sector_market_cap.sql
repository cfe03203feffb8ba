-- uses: daily_summary
WITH held AS (
    SELECT symbol, date, industry, close,
           (SELECT first(shares_outstanding ORDER BY effective_date DESC, filing_id DESC) FROM share_counts f
            WHERE f.symbol = d.symbol AND effective_date <= d.date AND shares_outstanding > 0) AS shares
    FROM daily_summary d JOIN stocks USING (symbol)
)
SELECT symbol, date, industry, shares AS shares_outstanding,
       CASE WHEN close > 0 THEN close::DOUBLE * shares END AS market_cap,
       sum(market_cap) OVER (PARTITION BY industry, date) AS sector_cap, market_cap / sector_cap AS weight
FROM held
