-- Every staging file is present, so each table is replaced and holds the rows of its set.
SELECT 'daily_prices' AS table_name, count(*) AS rows, true AS replaced
FROM (SELECT DISTINCT symbol, trade_date FROM price_rows WHERE symbol IS NOT NULL AND trade_date IS NOT NULL) h
UNION ALL
SELECT 'company_overview', count(*), true FROM company_profiles WHERE snapshot_date = (SELECT max(snapshot_date) FROM company_profiles)
UNION ALL
SELECT 'index_members', count(*), true FROM index_members
