-- uses: archive_days
SELECT symbol, date_trunc('month', date)::DATE AS month, arg_max(close, date) AS close FROM archive_days GROUP BY ALL
