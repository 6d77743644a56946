SELECT 'raw_tracks' AS table_name, loaded_at, count(*)::BIGINT AS row_count FROM raw_tracks GROUP BY loaded_at
UNION ALL
SELECT 'raw_artists', loaded_at, count(*)::BIGINT FROM raw_artists GROUP BY loaded_at
