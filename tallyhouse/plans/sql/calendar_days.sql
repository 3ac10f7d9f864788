-- The warehouse's calendar.
SELECT d AS date_id,
       strftime(d, '%Y%m%d')::INTEGER AS date_number,
       dayname(d) AS day_name,
       strftime(d, '%a') AS day_name_abbr,
       month(d)::INTEGER AS month_number,
       monthname(d) AS month_name,
       strftime(d, '%b') AS month_name_abbr,
       quarter(d)::INTEGER AS quarter_number,
       'Q' || quarter(d) AS quarter_name,
       min(d) OVER (PARTITION BY year(d), month(d)) AS start_of_month,
       max(d) OVER (PARTITION BY year(d), month(d)) AS end_of_month,
       min(d) OVER (PARTITION BY year(d), quarter(d)) AS start_of_quarter,
       max(d) OVER (PARTITION BY year(d), quarter(d)) AS end_of_quarter,
       min(d) OVER (PARTITION BY year(d)) AS start_of_year,
       max(d) OVER (PARTITION BY year(d)) AS end_of_year,
       strftime(d, '%Y%m') AS yyyymm,
       strftime(d, '%Y%m%d') AS yyyymmdd,
       isoyear(d)::INTEGER AS year_number,
       year(d)::VARCHAR AS year_only,
       year(d) || '-Q' || quarter(d) AS year_quarter,
       year(d) || '-Q' || quarter(d) || strftime(d, '-%b') AS year_quarter_month,
       strftime(d, '%Y-%b') AS year_month,
       (isodow(d) >= 6)::INTEGER AS is_weekend
FROM (SELECT unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 DAY))::DATE AS d)
