WITH years AS (
    SELECT unnest([year(bought_on), year(arrived_on), year(promised_on)]) AS y FROM dated_orders
    UNION VALUES (2016), (2017), (2018)
), days AS (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31),
        INTERVAL 1 DAY))::DATE AS date
    FROM years
)
SELECT date, year(date) AS year, quarter(date) AS quarter, month(date) AS month,
    left(monthname(date), 3) AS month_short_name, monthname(date) AS month_name,
    strftime(date, '%U')::BIGINT AS week_of_year, day(date) AS day_of_month,
    dayofweek(date) + 1 AS day_of_week, dayname(date) AS day_name, isodow(date) > 5 AS is_weekend,
    strftime(date, '%Y-%m') AS year_month
FROM days
