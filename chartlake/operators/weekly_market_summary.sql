SELECT chart_market, CAST(date_trunc('week', CAST(chart_date AS DATE)) AS DATE) AS week_start,
       count(*)::BIGINT AS track_rows, count(DISTINCT track_id)::BIGINT AS distinct_tracks,
       count(DISTINCT artist_name)::BIGINT AS distinct_artists,
       count(*) FILTER (WHERE release_category = 'new_release')::BIGINT AS new_releases
FROM track_facts GROUP BY 1, 2
