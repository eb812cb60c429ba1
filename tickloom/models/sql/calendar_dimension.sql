SELECT strftime(full_date, '%Y%m%d') AS date_key, full_date, year(full_date)::INT AS year,
       month(full_date)::INT AS month, monthname(full_date) AS month_name,
       quarter(full_date)::VARCHAR AS quarter,
       lpad(week(full_date)::VARCHAR, 2, '0') AS week_of_year,
       (isodow(full_date) >= 6)::INT AS is_weekend
FROM (
    SELECT unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE + 365,
                                  INTERVAL 1 DAY))::DATE AS full_date
    FROM $stage_prices
)
