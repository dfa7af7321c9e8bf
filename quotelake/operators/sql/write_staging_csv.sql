-- Rows written per staging set: staged history, latest overview snapshot, membership.
SELECT 'daily_prices' AS set_name, count(*) AS rows
FROM (SELECT DISTINCT symbol, trade_date FROM price_rows WHERE symbol IS NOT NULL AND trade_date IS NOT NULL) h
UNION ALL
SELECT 'company_overview', count(*) FROM company_profiles WHERE snapshot_date = (SELECT max(snapshot_date) FROM company_profiles)
UNION ALL
SELECT 'index_members', count(*) FROM index_members
