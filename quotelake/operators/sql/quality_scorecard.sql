-- One violations count per load-gate check over the landing tables.
WITH pages AS (
    SELECT regexp_extract(html, '(?s)<table.*?</table>') AS t FROM member_pages
),
member_rows AS (
    SELECT unnest(string_split_regex(t, '(?i)<tr[ >]')[3:]) AS r FROM pages
),
price_lines AS (
    SELECT body,
           len(list_filter(list_transform(string_split(body, chr(10)), lambda l: regexp_replace(l, '\r$', '')),
                           lambda l: trim(l) <> '')) AS n
    FROM price_payloads
)
SELECT 'null_key_rows' AS check_name, count(*) FILTER (WHERE symbol IS NULL OR trade_date IS NULL) AS violations FROM price_rows
UNION ALL
SELECT 'duplicate_key_groups', count(*) FROM (SELECT symbol, trade_date FROM price_rows GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'repeated_lines', count(*) - (SELECT count(*) FROM (SELECT DISTINCT delivery_id, line_no FROM price_rows) x) FROM price_rows
UNION ALL
SELECT 'orphan_symbols', count(*) FROM (
    SELECT DISTINCT p.symbol FROM price_rows p
    WHERE NOT EXISTS (
        SELECT 1 FROM company_profiles c
        WHERE c.snapshot_date = (SELECT max(snapshot_date) FROM company_profiles) AND nullif(c.symbol, '') = p.symbol
    )
) o
UNION ALL
SELECT 'non_positive_values', count(*) FILTER (
    WHERE open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 OR volume < 0) FROM price_rows
UNION ALL
SELECT 'zero_volume_rows', count(*) FILTER (WHERE volume = 0) FROM price_rows
UNION ALL
SELECT 'high_below_low', count(*) FILTER (WHERE high_price < low_price) FROM price_rows
UNION ALL
SELECT 'rejected_price_payloads', count(*) FILTER (WHERE regexp_matches(body, '^\s*[{<]') OR n < 2) FROM price_lines
UNION ALL
SELECT 'rejected_profile_payloads', count(*) FILTER (
    WHERE NOT CASE WHEN json_valid(body) THEN coalesce(json_type(body) = 'OBJECT'
                        AND json_type(body, '$.Symbol') = 'VARCHAR' AND json_extract_string(body, '$.Symbol') <> '', false)
                   ELSE false END) FROM profile_payloads
UNION ALL
SELECT 'rejected_member_rows', count(*) FILTER (WHERE len(regexp_extract_all(r, '(?i)<t[dh][ >]')) <> 8) FROM member_rows
UNION ALL
SELECT 'duplicate_profile_symbols', count(*) FROM (
    SELECT snapshot_date, symbol FROM company_profiles WHERE symbol IS NOT NULL GROUP BY ALL HAVING count(*) > 1
) s
