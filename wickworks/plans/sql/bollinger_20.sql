-- uses: all_indicators
SELECT symbol, date, bollinger_upper, bollinger_lower FROM all_indicators
