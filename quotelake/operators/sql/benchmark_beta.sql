WITH returns AS (
    SELECT r.symbol, r.trade_date, r.daily_return_pct::DOUBLE AS pct
    FROM @daily_return r JOIN @merge_price_history h ON h.symbol = r.symbol AND h.trade_date = r.trade_date
    WHERE r.daily_return_pct IS NOT NULL AND h.close_price <> 0
)
SELECT s.symbol, year(s.trade_date)::INT AS year_num, count(*) AS common_days,
    covar_pop(s.pct, b.pct) / nullif(var_pop(b.pct), 0) AS beta,
    avg(s.pct) - covar_pop(s.pct, b.pct) / nullif(var_pop(b.pct), 0) * avg(b.pct) AS alpha_pct
FROM returns s JOIN returns b ON b.trade_date = s.trade_date AND b.symbol = 'QIDX'
WHERE s.symbol <> 'QIDX'
GROUP BY s.symbol, year(s.trade_date)
HAVING count(*) >= 100
