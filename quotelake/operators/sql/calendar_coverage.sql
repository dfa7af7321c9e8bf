-- Staged days against the weekdays of each symbol's date span (days * 7 / (range * 5)).
WITH history AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts, delivery_id, line_no) AS rn
        FROM price_rows WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    ) ranked WHERE rn = 1
),
agg AS (
    SELECT symbol, count(*) AS days, CAST(date_diff('day', min(trade_date), max(trade_date)) AS INTEGER) AS calendar_day_range
    FROM history GROUP BY symbol
)
SELECT symbol, days, calendar_day_range,
       CAST(CASE WHEN calendar_day_range <> 0
                 THEN (2 * CAST(days AS HUGEINT) * 7 * 10000 + 5 * calendar_day_range) // (2 * 5 * calendar_day_range)
            END * 0.0001 AS DECIMAL(10, 4)) AS approx_coverage
FROM agg
