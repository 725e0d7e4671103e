WITH span AS (SELECT min(period_eff_date::DATE) AS lo, max(period_end_date::DATE) AS hi FROM policy_jobs),
d AS (SELECT unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date FROM span)
SELECT date, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, dayname(date) AS day_name, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       date - CAST(dayofweek(date) AS INTEGER) AS week_start, date - CAST(dayofweek(date) AS INTEGER) + 6 AS week_end,
       date_trunc('month', date)::DATE AS month_start, last_day(date) AS month_end, monthname(date) AS month_name,
       CAST(quarter(date) AS INTEGER) AS quarter, date_trunc('quarter', date)::DATE AS quarter_start,
       CASE WHEN month(date) <= 6 THEN 1 ELSE 2 END AS half, date_trunc('year', date)::DATE AS year_start, CAST(year(date) AS INTEGER) AS year,
       (year(date) % 4 = 0 AND (year(date) % 100 <> 0 OR year(date) % 400 = 0)) AS is_leap_year,
       CAST(date_diff('day', DATE '2024-12-31', date) AS INTEGER) AS days_from_as_of
FROM d
