SELECT column_name, failures::BIGINT AS failures, failures = 0 AS passed FROM (
  SELECT 'track_id' AS column_name, count(*) FILTER (WHERE track_id IS NULL) AS failures FROM raw_tracks
  UNION ALL SELECT 'track_name', count(*) FILTER (WHERE track_name IS NULL) FROM raw_tracks
  UNION ALL SELECT 'artist_name', count(*) FILTER (WHERE artist_name IS NULL) FROM raw_tracks
  UNION ALL SELECT 'album_name', count(*) FILTER (WHERE album_name IS NULL) FROM raw_tracks
  UNION ALL SELECT 'genre', count(*) FILTER (WHERE genre IS NULL) FROM raw_tracks
  UNION ALL SELECT 'release_date', count(*) FILTER (WHERE release_date IS NULL) FROM raw_tracks
  UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL) FROM raw_tracks
  UNION ALL SELECT 'chart_market', count(*) FILTER (WHERE chart_market IS NULL) FROM raw_tracks
  UNION ALL SELECT 'extracted_at', count(*) FILTER (WHERE extracted_at IS NULL) FROM raw_tracks
  UNION ALL SELECT 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM raw_tracks
)
