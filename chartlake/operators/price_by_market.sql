SELECT chart_market, price_tier, count(*)::BIGINT AS track_rows, count(price)::BIGINT AS priced_rows,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM track_facts GROUP BY chart_market, price_tier
