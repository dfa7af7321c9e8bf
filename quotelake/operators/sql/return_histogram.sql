-- Unrounded returns of the staged history in one-percent bins over [-10, 10), outliers in 0 and 21.
-- A return r = 100 * (c - p) / p is compared on integers: r < k  <=>  100 * (c - p) < k * p for p > 0.
WITH history AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts, delivery_id, line_no) AS rn
        FROM price_rows WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    ) ranked WHERE rn = 1
),
pairs AS (
    SELECT CAST(close_price * 10000 AS HUGEINT) AS c,
           CAST(lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) * 10000 AS HUGEINT) AS p
    FROM history
),
rets AS (
    SELECT 100 * (c - p) * sign(p) AS num, abs(p) AS den FROM pairs WHERE c IS NOT NULL AND p IS NOT NULL AND p <> 0
)
SELECT CAST(CASE WHEN num < -10 * den THEN 0
                 WHEN num >= 10 * den THEN 21
                 ELSE (num + 10 * den) // den + 1 END AS INTEGER) AS bin,
       count(*) AS frequency
FROM rets
GROUP BY 1
