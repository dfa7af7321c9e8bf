-- Closes in ten equal-width bins between the observed minimum and maximum, computed on whole units.
WITH bounds AS (
    SELECT CAST(min(close_price) * 10000 AS HUGEINT) AS lo, CAST(max(close_price) * 10000 AS HUGEINT) AS hi FROM price_rows
),
binned AS (
    SELECT close_price,
           CASE WHEN close_price IS NOT NULL AND hi > lo
                THEN ((CAST(close_price * 10000 AS HUGEINT) - lo) * 10) // (hi - lo) + 1 END AS bin
    FROM price_rows, bounds
),
counted AS (
    SELECT bin, min(close_price) AS from_value, max(close_price) AS to_value, count(*) AS frequency FROM binned GROUP BY bin
),
total AS (SELECT sum(frequency) AS t FROM counted)
SELECT CAST(bin AS INTEGER) AS bin, from_value, to_value, frequency,
       CAST(CAST((2 * 10000 * CAST(frequency AS HUGEINT) + t) // (2 * t) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(5, 2)) AS pct
FROM counted, total
