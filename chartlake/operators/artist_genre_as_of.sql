WITH artists AS (
  SELECT trim(artist_name, ' ') AS artist_name, chart_market, CAST(extracted_at AS TIMESTAMP) AS seen_at, trim(genre, ' ') AS genre
  FROM raw_artists
), days AS (
  SELECT DISTINCT trim(artist_name, ' ') AS artist_name, chart_market, CAST(CAST(extracted_at AS TIMESTAMP) AS DATE) AS day FROM raw_tracks
), genres AS (
  SELECT d.*, a.genre FROM days d JOIN artists a ON a.artist_name = d.artist_name AND a.chart_market = d.chart_market AND CAST(seen_at AS DATE) <= day
  QUALIFY row_number() OVER (PARTITION BY d.artist_name, d.chart_market, day ORDER BY seen_at DESC, genre NULLS LAST) = 1)
SELECT track_id, trim(track_name, ' ') AS track_name, trim(t.artist_name, ' ') AS artist_name, t.chart_market, trim(t.genre, ' ') AS track_genre,
       g.genre AS artist_genre, CAST(extracted_at AS TIMESTAMP) AS chart_date, loaded_at
FROM raw_tracks t LEFT JOIN genres g ON g.artist_name = trim(t.artist_name, ' ') AND g.chart_market = t.chart_market
  AND g.day = CAST(CAST(extracted_at AS TIMESTAMP) AS DATE)
WHERE track_name IS NOT NULL AND t.artist_name IS NOT NULL
