SELECT track_id, count(*)::BIGINT AS occurrences FROM raw_tracks
WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(*) > 1
