-- feed entries
SELECT doc_id, run_id, feed_order, position, chart_market, track_id, track_name, artist_name,
       album_name, genre, release_date, price
FROM entries
