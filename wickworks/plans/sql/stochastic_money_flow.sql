-- uses: archive_days
WITH measured AS (
    SELECT symbol, date, (high + low + close) / 3 * volume AS value,
           high + low + close - lag(high + low + close) OVER history AS move,
           min(least(low, close)) OVER fortnight AS lowest, max(greatest(high, close)) OVER fortnight AS highest,
           CASE WHEN highest > lowest THEN 100 * (close - lowest) / (highest - lowest) END AS stochastic_k
    FROM archive_days
    WINDOW history AS (PARTITION BY symbol ORDER BY date), fortnight AS (history ROWS 13 PRECEDING)
)
SELECT symbol, date, stochastic_k, avg(stochastic_k) OVER (history ROWS 2 PRECEDING) AS stochastic_d,
       100 * sum(if(move > 0, value, 0)) OVER fortnight
           / nullif(sum(if(move <> 0, value, 0)) OVER fortnight, 0) AS money_flow
FROM measured
WINDOW history AS (PARTITION BY symbol ORDER BY date), fortnight AS (history ROWS 13 PRECEDING)
