-- feed entries
SELECT 'raw_tracks' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT run_id, track_id FROM entries))::BIGINT AS row_count
UNION ALL
SELECT 'raw_artists', (SELECT count(*) FROM (SELECT DISTINCT run_id, artist_name, chart_market FROM entries))::BIGINT
