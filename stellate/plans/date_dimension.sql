-- Calendar 2019-2027 with fiscal periods (year from April) and GB business days.
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, d AS full_date, dayname(d) AS day_of_week,
       isodow(d) < 6 AND d NOT IN (SELECT holiday_date FROM holiday_calendar WHERE country_code = 'GB') AS is_business_day,
       CAST(year(d) + CASE WHEN month(d) >= 4 THEN 1 ELSE 0 END AS BIGINT) AS fiscal_year,
       CAST((((month(d) + 8) % 12) + 1 + 2) // 3 AS BIGINT) AS fiscal_quarter,
       CAST(((month(d) + 8) % 12) + 1 AS BIGINT) AS fiscal_month,
       monthname(d) AS month_name, strftime(d, '%Y-%m') AS year_month
FROM (SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '2019-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS t(g))
