SELECT ['symbol_week', 'symbol', 'week', 'total'][grouping(ticker, monday) + 1] AS level,
       coalesce(ticker, '') AS symbol, coalesce(monday, '') AS week_start, count(*) AS fact_rows,
       count(DISTINCT asset_id) AS asset_count, count(*) FILTER (is_weekend = 1) AS weekend_rows,
       count(price_usd) AS priced_rows, avg(rsi_24h) AS avg_rsi
FROM (
    SELECT *, coalesce(symbol, '') AS ticker,
           strftime(date_trunc('week', full_date), '%Y%m%d') AS monday
    FROM $star_view
)
GROUP BY CUBE (ticker, monday)
HAVING fact_rows > 0
