-- uses: all_indicators
SELECT symbol, date, moving_average, 50 AS period FROM all_indicators
