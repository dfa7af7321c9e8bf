-- Volumes by number of digits minus one; zero, negative and NULL volumes share the NULL bin.
WITH binned AS (
    SELECT CASE WHEN volume > 0 THEN length(CAST(volume AS VARCHAR)) - 1 END AS log10_bin FROM price_rows
),
counted AS (SELECT log10_bin, count(*) AS frequency FROM binned GROUP BY log10_bin),
total AS (SELECT sum(frequency) AS t FROM counted)
SELECT CAST(log10_bin AS INTEGER) AS log10_bin,
       CAST(CAST(10 AS HUGEINT) ** log10_bin AS DECIMAL(24, 0)) AS from_value,
       CAST(CAST(10 AS HUGEINT) ** (log10_bin + 1) AS DECIMAL(24, 0)) AS to_value,
       frequency,
       CAST(CAST((2 * 10000 * CAST(frequency AS HUGEINT) + t) // (2 * t) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(5, 2)) AS pct
FROM counted, total
