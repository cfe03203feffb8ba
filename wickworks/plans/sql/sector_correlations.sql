-- uses: sector_returns
SELECT date_trunc('quarter', a.date)::DATE AS quarter, a.industry AS industry_a, b.industry AS industry_b,
       count(*)::INT AS date_count,
       CASE WHEN count(DISTINCT a.daily_return) > 1 AND count(DISTINCT b.daily_return) > 1
            THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM sector_returns a JOIN sector_returns b ON a.date = b.date AND a.industry < b.industry
GROUP BY 1, 2, 3 HAVING count(*) >= 20
