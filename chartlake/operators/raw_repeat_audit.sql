SELECT 'raw_tracks' AS table_name, (SELECT count(*) FROM raw_tracks)::BIGINT AS total_rows,
       ((SELECT count(*) FROM raw_tracks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_tracks)))::BIGINT AS exact_repeats,
       (SELECT count(*) FROM (SELECT track_id, track_name, artist_name, album_name, genre, release_date, price, chart_market, extracted_at FROM raw_tracks GROUP BY track_id, track_name, artist_name, album_name, genre, release_date, price, chart_market, extracted_at HAVING count(DISTINCT loaded_at) >= 2))::BIGINT AS reloaded
UNION ALL
SELECT 'raw_artists' AS table_name, (SELECT count(*) FROM raw_artists)::BIGINT AS total_rows,
       ((SELECT count(*) FROM raw_artists) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_artists)))::BIGINT AS exact_repeats,
       (SELECT count(*) FROM (SELECT artist_name, genre, chart_market, extracted_at FROM raw_artists GROUP BY artist_name, genre, chart_market, extracted_at HAVING count(DISTINCT loaded_at) >= 2))::BIGINT AS reloaded
