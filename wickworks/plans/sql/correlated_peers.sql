-- uses: stock_correlations
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)::INT AS peer_rank,
       peer, industry, correlation, date_count
FROM stock_correlations QUALIFY peer_rank <= 5
