-- Calendar of every day from the least to the greatest staged trade date, Spanish names.
WITH history AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts, delivery_id, line_no) AS rn
        FROM price_rows WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    ) ranked WHERE rn = 1
),
spine AS (
    SELECT CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE) AS d
    FROM history HAVING count(*) > 0
)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       d AS full_date,
       CAST(day(d) AS INTEGER) AS day_of_month,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(d)] AS day_name,
       CAST(isodow(d) AS INTEGER) AS day_of_week,
       CAST(week(d) AS INTEGER) AS week_of_year,
       CAST(month(d) AS INTEGER) AS month_num,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
        'Noviembre', 'Diciembre'][month(d)] AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter_num,
       CAST(year(d) AS INTEGER) AS year_num,
       CASE WHEN last_day(d) = d THEN 'Y' ELSE 'N' END AS is_month_end,
       CASE WHEN month(d) = 12 AND day(d) = 31 THEN 'Y' ELSE 'N' END AS is_year_end
FROM spine
