-- Close range, exact mean (2 places, half away from zero), date span and rows per landed symbol.
SELECT symbol,
       min(close_price) AS min_close,
       max(close_price) AS max_close,
       CAST(CASE WHEN count(close_price) > 0 THEN
            sign(sum(CAST(close_price * 10000 AS HUGEINT))) *
            ((2 * abs(sum(CAST(close_price * 10000 AS HUGEINT))) + 100 * count(close_price)) // (200 * count(close_price)))
       END * 0.01 AS DECIMAL(14, 2)) AS avg_close,
       min(trade_date) AS first_date,
       max(trade_date) AS last_date,
       count(*) AS trading_days
FROM price_rows
GROUP BY symbol
