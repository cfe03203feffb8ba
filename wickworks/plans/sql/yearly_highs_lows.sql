-- uses: archive_days
SELECT d.symbol, d.date, max(w.high)::FLOAT AS high_52w, min(w.low)::FLOAT AS low_52w,
       first(w.date ORDER BY w.high DESC, w.date DESC) AS high_date,
       coalesce(bool_and(d.high > w.high) FILTER (w.date < d.date), false) AS new_high,
       coalesce(bool_and(d.low < w.low) FILTER (w.date < d.date), false) AS new_low
FROM archive_days d JOIN archive_days w ON w.symbol = d.symbol AND d.date - w.date BETWEEN 0 AND 364
GROUP BY d.symbol, d.date
