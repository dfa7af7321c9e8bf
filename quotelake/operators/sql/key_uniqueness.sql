-- Rows against distinct non-NULL symbols of the latest overview and of the membership.
SELECT 'company_overview' AS table_name, count(*) AS total, count(DISTINCT nullif(symbol, '')) AS distinct_values
FROM company_profiles
WHERE snapshot_date = (SELECT max(snapshot_date) FROM company_profiles)
UNION ALL
SELECT 'index_members', count(*), count(DISTINCT nullif(symbol, '')) FROM index_members
