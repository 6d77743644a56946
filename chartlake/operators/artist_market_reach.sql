SELECT artist_name, count(DISTINCT chart_market)::BIGINT AS markets, count(*)::BIGINT AS track_rows,
       count(DISTINCT track_id)::BIGINT AS distinct_tracks, min(chart_date) AS first_seen, max(chart_date) AS last_seen
FROM track_facts WHERE artist_name IS NOT NULL GROUP BY artist_name
