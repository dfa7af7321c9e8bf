-- Members from the first table of each listing page: rows after the header with exactly eight
-- cells; cell text without tags, common character entities decoded, trimmed, empty as NULL.
WITH pages AS (
    SELECT page_id, regexp_extract(html, '(?s)<table.*?</table>') AS t FROM member_pages
),
rows_ AS (
    SELECT page_id, unnest(string_split_regex(t, '(?i)<tr[ >]')[3:]) AS r,
           unnest(range(1, len(string_split_regex(t, '(?i)<tr[ >]')) - 1)) AS row_no
    FROM pages
),
cells AS (
    SELECT page_id, row_no,
           list_transform(
               string_split_regex(r, '(?i)<t[dh](\s[^>]*)?>')[2:],
               lambda c: nullif(trim(replace(replace(replace(replace(replace(replace(
                   regexp_replace(c, '<[^>]*>', '', 'g'),
                   '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', chr(160)), '&amp;', '&'),
                   ' ' || chr(9) || chr(10) || chr(13)), '')
           ) AS c
    FROM rows_
)
SELECT page_id, CAST(row_no AS INTEGER) AS row_no,
       c[1] AS symbol, c[2] AS security_name, c[3] AS gics_sector, c[4] AS gics_sub_industry,
       c[5] AS hq_location, c[6] AS date_added, c[7] AS cik, c[8] AS founded
FROM cells
WHERE len(c) = 8
