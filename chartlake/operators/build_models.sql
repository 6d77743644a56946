WITH f AS (
WITH t AS (
SELECT track_id, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name,
       trim(album_name, ' ') AS album_name, trim(genre, ' ') AS genre, chart_market, price,
       left(release_date, 10) AS release_date,
       CASE WHEN price = 0 THEN 'free' WHEN price < 1.29 THEN 'standard' ELSE 'premium' END AS price_tier,
       CAST(extracted_at AS TIMESTAMP) AS extracted_at, loaded_at
FROM raw_tracks WHERE track_name IS NOT NULL AND artist_name IS NOT NULL), a AS (
SELECT artist_name, genre, chart_market, extracted_at, loaded_at FROM (
  SELECT trim(artist_name, ' ') AS artist_name, trim(genre, ' ') AS genre, chart_market,
         CAST(extracted_at AS TIMESTAMP) AS extracted_at, loaded_at,
         row_number() OVER (PARTITION BY trim(artist_name, ' '), chart_market
                            ORDER BY loaded_at DESC, CAST(extracted_at AS TIMESTAMP) DESC,
                                     trim(genre, ' ') ASC NULLS LAST) AS rn
  FROM raw_artists WHERE artist_name IS NOT NULL
) WHERE rn = 1),
j AS (
  SELECT t.*, a.genre AS artist_genre,
         CASE WHEN regexp_full_match(t.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN date_diff('day', try_cast(t.release_date AS DATE), CAST(t.extracted_at AS DATE)) END::INTEGER AS days
  FROM t LEFT JOIN a ON t.artist_name = a.artist_name AND t.chart_market = a.chart_market
)
SELECT track_id, track_name, artist_name, album_name, chart_market, genre AS track_genre, artist_genre,
       price, price_tier, release_date, extracted_at AS chart_date, days AS days_since_release,
       CASE WHEN days <= 30 THEN 'new_release' WHEN days <= 365 THEN 'recent' ELSE 'catalogue' END AS release_category,
       loaded_at
FROM j),
d AS (SELECT artist_name, chart_market, artist_genre FROM f GROUP BY artist_name, chart_market, artist_genre)
SELECT 'stg_tracks' AS model, (SELECT count(*) FROM (
SELECT track_id, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name,
       trim(album_name, ' ') AS album_name, trim(genre, ' ') AS genre, chart_market, price,
       left(release_date, 10) AS release_date,
       CASE WHEN price = 0 THEN 'free' WHEN price < 1.29 THEN 'standard' ELSE 'premium' END AS price_tier,
       CAST(extracted_at AS TIMESTAMP) AS extracted_at, loaded_at
FROM raw_tracks WHERE track_name IS NOT NULL AND artist_name IS NOT NULL))::BIGINT AS row_count
UNION ALL SELECT 'stg_artists', (SELECT count(*) FROM (
SELECT artist_name, genre, chart_market, extracted_at, loaded_at FROM (
  SELECT trim(artist_name, ' ') AS artist_name, trim(genre, ' ') AS genre, chart_market,
         CAST(extracted_at AS TIMESTAMP) AS extracted_at, loaded_at,
         row_number() OVER (PARTITION BY trim(artist_name, ' '), chart_market
                            ORDER BY loaded_at DESC, CAST(extracted_at AS TIMESTAMP) DESC,
                                     trim(genre, ' ') ASC NULLS LAST) AS rn
  FROM raw_artists WHERE artist_name IS NOT NULL
) WHERE rn = 1))::BIGINT
UNION ALL SELECT 'fct_track_performance', (SELECT count(*) FROM f)::BIGINT
UNION ALL SELECT 'dim_artists', (SELECT count(*) FROM d)::BIGINT
