WITH staged AS (
  SELECT track_id, chart_market, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name, trim(album_name, ' ') AS album_name,
         trim(genre, ' ') AS genre, price, left(release_date, 10) AS release_date,
         CASE WHEN price = 0 THEN 'free' WHEN price < 1.29 THEN 'standard' ELSE 'premium' END AS price_tier,
         CAST(extracted_at AS TIMESTAMP) AS extracted_at, loaded_at
  FROM raw_tracks WHERE track_name IS NOT NULL AND artist_name IS NOT NULL AND track_id IS NOT NULL)
SELECT track_id, chart_market, track_name, artist_name, album_name, genre, price, release_date, price_tier,
       min(extracted_at) OVER (PARTITION BY track_id, chart_market) AS first_seen_at, extracted_at, loaded_at
FROM staged
QUALIFY row_number() OVER (PARTITION BY track_id, chart_market ORDER BY loaded_at DESC, extracted_at DESC,
  track_name NULLS LAST, artist_name NULLS LAST, album_name NULLS LAST, genre NULLS LAST, release_date NULLS LAST, price NULLS LAST) = 1
