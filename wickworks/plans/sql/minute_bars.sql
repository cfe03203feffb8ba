-- uses: typed_lines
SELECT row_id, symbol, datetime, date, open, high, low, close, volume
FROM typed_lines
WHERE datetime IS NOT NULL AND symbol IN (SELECT symbol FROM stocks)
