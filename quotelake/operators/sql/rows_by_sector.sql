-- Landed price rows per latest-overview sector, as a share of the rows matching a profile.
WITH overview AS (
    SELECT nullif(symbol, '') AS symbol, nullif(sector, '') AS sector
    FROM company_profiles
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM company_profiles)
),
joined AS (
    SELECT o.sector FROM price_rows p JOIN overview o ON p.symbol = o.symbol
),
counted AS (SELECT sector, count(*) AS price_rows FROM joined GROUP BY sector),
total AS (SELECT sum(price_rows) AS t FROM counted)
SELECT sector, price_rows,
       CAST(CAST((2 * 10000 * CAST(price_rows AS HUGEINT) + t) // (2 * t) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(5, 2)) AS pct
FROM counted, total
