-- uses: daily_returns
WITH paired AS (SELECT *, daily_return AS own, avg(daily_return) OVER (PARTITION BY date) AS market FROM daily_returns)
SELECT symbol, date,
       CASE WHEN min(market) OVER span < max(market) OVER span THEN regr_slope(own, market) OVER span END AS beta,
       avg(own) OVER span - beta * avg(market) OVER span AS alpha,
       CASE WHEN beta IS NOT NULL AND min(own) OVER span < max(own) OVER span
            THEN corr(own, market) OVER span END AS correlation
FROM paired WINDOW span AS (PARTITION BY symbol ORDER BY date ROWS 59 PRECEDING)
QUALIFY n >= 60
