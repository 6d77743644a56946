-- feed entries
SELECT run_id, artist_name, genre, chart_market, extracted_at, (SELECT max(landed_at) FROM chart_feeds) AS loaded_at
FROM entries
QUALIFY row_number() OVER (PARTITION BY run_id, artist_name, chart_market ORDER BY feed_order, position) = 1
