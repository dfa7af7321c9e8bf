-- Distinct years, quarters, months and days of the landed trade dates.
SELECT count(DISTINCT year(trade_date)) AS years,
       count(DISTINCT (year(trade_date), quarter(trade_date))) AS quarters,
       count(DISTINCT (year(trade_date), month(trade_date))) AS months,
       count(DISTINCT trade_date) AS days
FROM price_rows
WHERE trade_date IS NOT NULL
