-- Minimum, maximum, exact mean and median, sample deviation, rows and NULLs of the numeric price fields.
SELECT 'OPEN_PRICE' AS field,
       CAST(min(open_price) AS DECIMAL(24, 5)) AS minimum,
       CAST(max(open_price) AS DECIMAL(24, 5)) AS maximum,
       CAST(CAST((sign(sum(CAST(open_price * 10000 AS HUGEINT)) * 10000) * sign(count(open_price) * 10000) * ((2 * abs(sum(CAST(open_price * 10000 AS HUGEINT)) * 10000) + abs(count(open_price) * 10000)) // (2 * abs(count(open_price) * 10000)))) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(24, 5)) AS average,
       CAST(CAST((sign((list_sort(list(CAST(open_price * 10000 AS HUGEINT)))[(count(open_price) + 1) // 2] + list_sort(list(CAST(open_price * 10000 AS HUGEINT)))[count(open_price) // 2 + 1]) * 10000) * sign(2 * 10000) * ((2 * abs((list_sort(list(CAST(open_price * 10000 AS HUGEINT)))[(count(open_price) + 1) // 2] + list_sort(list(CAST(open_price * 10000 AS HUGEINT)))[count(open_price) // 2 + 1]) * 10000) + abs(2 * 10000)) // (2 * abs(2 * 10000)))) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(24, 5)) AS median,
       CASE WHEN count(open_price) = 1 THEN CAST(0 AS DECIMAL(24, 5))
            ELSE CAST(round(CAST(CAST(stddev_samp(CAST(open_price AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DECIMAL(24, 5)) END AS std_dev,
       count(*) AS n,
       count(*) - count(open_price) AS nulls
FROM price_rows
UNION ALL
SELECT 'HIGH_PRICE' AS field,
       CAST(min(high_price) AS DECIMAL(24, 5)) AS minimum,
       CAST(max(high_price) AS DECIMAL(24, 5)) AS maximum,
       CAST(CAST((sign(sum(CAST(high_price * 10000 AS HUGEINT)) * 100000) * sign(count(high_price) * 10000) * ((2 * abs(sum(CAST(high_price * 10000 AS HUGEINT)) * 100000) + abs(count(high_price) * 10000)) // (2 * abs(count(high_price) * 10000)))) AS DECIMAL(38, 0)) * 0.00001 AS DECIMAL(24, 5)) AS average,
       CAST(CAST((sign((list_sort(list(CAST(high_price * 10000 AS HUGEINT)))[(count(high_price) + 1) // 2] + list_sort(list(CAST(high_price * 10000 AS HUGEINT)))[count(high_price) // 2 + 1]) * 100000) * sign(2 * 10000) * ((2 * abs((list_sort(list(CAST(high_price * 10000 AS HUGEINT)))[(count(high_price) + 1) // 2] + list_sort(list(CAST(high_price * 10000 AS HUGEINT)))[count(high_price) // 2 + 1]) * 100000) + abs(2 * 10000)) // (2 * abs(2 * 10000)))) AS DECIMAL(38, 0)) * 0.00001 AS DECIMAL(24, 5)) AS median,
       CASE WHEN count(high_price) = 1 THEN CAST(0 AS DECIMAL(24, 5))
            ELSE CAST(round(CAST(CAST(stddev_samp(CAST(high_price AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 12)), 5) AS DECIMAL(24, 5)) END AS std_dev,
       count(*) AS n,
       count(*) - count(high_price) AS nulls
FROM price_rows
UNION ALL
SELECT 'LOW_PRICE' AS field,
       CAST(min(low_price) AS DECIMAL(24, 5)) AS minimum,
       CAST(max(low_price) AS DECIMAL(24, 5)) AS maximum,
       CAST(CAST((sign(sum(CAST(low_price * 10000 AS HUGEINT)) * 100000) * sign(count(low_price) * 10000) * ((2 * abs(sum(CAST(low_price * 10000 AS HUGEINT)) * 100000) + abs(count(low_price) * 10000)) // (2 * abs(count(low_price) * 10000)))) AS DECIMAL(38, 0)) * 0.00001 AS DECIMAL(24, 5)) AS average,
       CAST(CAST((sign((list_sort(list(CAST(low_price * 10000 AS HUGEINT)))[(count(low_price) + 1) // 2] + list_sort(list(CAST(low_price * 10000 AS HUGEINT)))[count(low_price) // 2 + 1]) * 100000) * sign(2 * 10000) * ((2 * abs((list_sort(list(CAST(low_price * 10000 AS HUGEINT)))[(count(low_price) + 1) // 2] + list_sort(list(CAST(low_price * 10000 AS HUGEINT)))[count(low_price) // 2 + 1]) * 100000) + abs(2 * 10000)) // (2 * abs(2 * 10000)))) AS DECIMAL(38, 0)) * 0.00001 AS DECIMAL(24, 5)) AS median,
       CASE WHEN count(low_price) = 1 THEN CAST(0 AS DECIMAL(24, 5))
            ELSE CAST(round(CAST(CAST(stddev_samp(CAST(low_price AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 12)), 5) AS DECIMAL(24, 5)) END AS std_dev,
       count(*) AS n,
       count(*) - count(low_price) AS nulls
FROM price_rows
UNION ALL
SELECT 'CLOSE_PRICE' AS field,
       CAST(min(close_price) AS DECIMAL(24, 5)) AS minimum,
       CAST(max(close_price) AS DECIMAL(24, 5)) AS maximum,
       CAST(CAST((sign(sum(CAST(close_price * 10000 AS HUGEINT)) * 100000) * sign(count(close_price) * 10000) * ((2 * abs(sum(CAST(close_price * 10000 AS HUGEINT)) * 100000) + abs(count(close_price) * 10000)) // (2 * abs(count(close_price) * 10000)))) AS DECIMAL(38, 0)) * 0.00001 AS DECIMAL(24, 5)) AS average,
       CAST(CAST((sign((list_sort(list(CAST(close_price * 10000 AS HUGEINT)))[(count(close_price) + 1) // 2] + list_sort(list(CAST(close_price * 10000 AS HUGEINT)))[count(close_price) // 2 + 1]) * 100000) * sign(2 * 10000) * ((2 * abs((list_sort(list(CAST(close_price * 10000 AS HUGEINT)))[(count(close_price) + 1) // 2] + list_sort(list(CAST(close_price * 10000 AS HUGEINT)))[count(close_price) // 2 + 1]) * 100000) + abs(2 * 10000)) // (2 * abs(2 * 10000)))) AS DECIMAL(38, 0)) * 0.00001 AS DECIMAL(24, 5)) AS median,
       CASE WHEN count(close_price) = 1 THEN CAST(0 AS DECIMAL(24, 5))
            ELSE CAST(round(CAST(CAST(stddev_samp(CAST(close_price AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 12)), 5) AS DECIMAL(24, 5)) END AS std_dev,
       count(*) AS n,
       count(*) - count(close_price) AS nulls
FROM price_rows
UNION ALL
SELECT 'VOLUME' AS field,
       CAST(min(volume) AS DECIMAL(24, 5)) AS minimum,
       CAST(max(volume) AS DECIMAL(24, 5)) AS maximum,
       CAST(CAST((sign(sum(CAST(volume AS HUGEINT)) * 100) * sign(count(volume) * 1) * ((2 * abs(sum(CAST(volume AS HUGEINT)) * 100) + abs(count(volume) * 1)) // (2 * abs(count(volume) * 1)))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(24, 5)) AS average,
       CAST(CAST((sign((list_sort(list(CAST(volume AS HUGEINT)))[(count(volume) + 1) // 2] + list_sort(list(CAST(volume AS HUGEINT)))[count(volume) // 2 + 1]) * 100) * sign(2 * 1) * ((2 * abs((list_sort(list(CAST(volume AS HUGEINT)))[(count(volume) + 1) // 2] + list_sort(list(CAST(volume AS HUGEINT)))[count(volume) // 2 + 1]) * 100) + abs(2 * 1)) // (2 * abs(2 * 1)))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(24, 5)) AS median,
       CASE WHEN count(volume) = 1 THEN CAST(0 AS DECIMAL(24, 5))
            ELSE CAST(round(CAST(CAST(stddev_samp(CAST(volume AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DECIMAL(24, 5)) END AS std_dev,
       count(*) AS n,
       count(*) - count(volume) AS nulls
FROM price_rows
