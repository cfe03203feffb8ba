-- uses: all_indicators
SELECT symbol, date, atr, 14 AS period FROM all_indicators
