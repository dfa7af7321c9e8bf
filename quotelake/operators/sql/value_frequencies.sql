-- Count and share (2 places, half away from zero) of each value of price symbol and
-- of the latest overview's sector, exchange and industry (empty text as NULL).
WITH overview AS (
    SELECT nullif(sector, '') AS sector, nullif(exchange, '') AS exchange, nullif(industry, '') AS industry
    FROM company_profiles
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM company_profiles)
),
freq AS (
    SELECT 'symbol' AS column_name, symbol AS value, count(*) AS abs_freq FROM price_rows GROUP BY symbol
    UNION ALL SELECT 'sector', sector, count(*) FROM overview GROUP BY sector
    UNION ALL SELECT 'exchange', exchange, count(*) FROM overview GROUP BY exchange
    UNION ALL SELECT 'industry', industry, count(*) FROM overview GROUP BY industry
),
totals AS (SELECT column_name, sum(abs_freq) AS total FROM freq GROUP BY column_name)
SELECT f.column_name, f.value, f.abs_freq,
       CAST(CAST((2 * 10000 * CAST(f.abs_freq AS HUGEINT) + t.total) // (2 * t.total) AS DECIMAL(20, 0)) * 0.01
            AS DECIMAL(5, 2)) AS freq_pct
FROM freq f JOIN totals t USING (column_name)
