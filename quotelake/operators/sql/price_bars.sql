WITH h AS (
    SELECT * FROM @merge_price_history
    WHERE open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL AND volume IS NOT NULL
),
bars AS (
    SELECT symbol, period, date_trunc(period, trade_date)::DATE AS period_start,
        arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
        arg_max(close_price, trade_date) AS close_price, sum(volume) AS volume, count(*) AS trading_days
    FROM h, (VALUES ('week'), ('month'), ('quarter'), ('year')) AS p (period)
    GROUP BY ALL
),
moves AS (SELECT *, lag(close_price) OVER (PARTITION BY symbol, period ORDER BY period_start) AS before FROM bars)
SELECT * EXCLUDE (before),
    -- Prices have 4 places, so this whole-number division rounds exactly.
    CASE WHEN before <> 0 THEN (sign((close_price - before) * before) * ((abs(close_price - before) * 10000)::HUGEINT * 2000000 // (abs(before) * 10000)::HUGEINT + 1) // 2)::DECIMAL(30,0) / 10000 END AS bar_return_pct
FROM moves
