-- (symbol, trade_date) groups with more than one landed row; NULL parts group together.
SELECT symbol, trade_date, count(*) AS occurrences
FROM price_rows
GROUP BY symbol, trade_date
HAVING count(*) > 1
