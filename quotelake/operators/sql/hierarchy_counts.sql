-- Latest-overview rows per sector > industry with sector subtotals and a grand total.
WITH overview AS (
    SELECT nullif(sector, '') AS sector, nullif(industry, '') AS industry
    FROM company_profiles
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM company_profiles)
)
SELECT CAST(grouping(sector) AS INTEGER) AS g_sector, CAST(grouping(industry) AS INTEGER) AS g_industry,
       sector, industry, count(*) AS companies
FROM overview
GROUP BY ROLLUP (sector, industry)
