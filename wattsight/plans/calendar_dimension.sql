-- Day calendar from 2025-01-01 to 2025-03-31 with Sunday-start weeks (week 1 holds 1 January).
WITH d AS (SELECT range::DATE AS date FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY))
SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, monthname(date) AS month_name,
       'Q' || quarter(date) AS quarter, (dayofweek(date) + 1)::INTEGER AS day_of_week, dayname(date) AS weekday_name,
       (1 + floor((dayofyear(date) - 1 + dayofweek(make_date(year(date), 1, 1))) / 7))::INTEGER AS week_of_year,
       dayofweek(date) IN (0, 6) AS is_weekend
FROM d
