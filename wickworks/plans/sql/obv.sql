-- uses: all_indicators
SELECT symbol, date, obv FROM all_indicators
