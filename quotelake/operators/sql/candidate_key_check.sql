-- Rows, distinct (symbol, trade_date) pairs counting NULL as a value, rows with a NULL part.
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT symbol, trade_date FROM price_rows) d) AS distinct_combinations,
       count(*) FILTER (WHERE symbol IS NULL OR trade_date IS NULL) AS nulls
FROM price_rows
