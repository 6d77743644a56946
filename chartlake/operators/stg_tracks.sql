SELECT track_id, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name,
       trim(album_name, ' ') AS album_name, trim(genre, ' ') AS genre, chart_market, price,
       left(release_date, 10) AS release_date,
       CASE WHEN price = 0 THEN 'free' WHEN price < 1.29 THEN 'standard' ELSE 'premium' END AS price_tier,
       CAST(extracted_at AS TIMESTAMP) AS extracted_at, loaded_at
FROM raw_tracks WHERE track_name IS NOT NULL AND artist_name IS NOT NULL
