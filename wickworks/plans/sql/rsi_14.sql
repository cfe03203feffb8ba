-- uses: all_indicators
SELECT symbol, date, rsi_14, 14 AS period FROM all_indicators
