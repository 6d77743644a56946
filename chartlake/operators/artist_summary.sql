SELECT artist_name, chart_market, artist_genre AS genre,
  count(DISTINCT track_id)::BIGINT AS total_tracks_charted,
  count(DISTINCT track_genre)::BIGINT AS genre_diversity,
  avg(price) AS avg_track_price,
  min(release_date) AS earliest_release,
  max(release_date) AS latest_release,
  count(*) FILTER (WHERE release_category = 'new_release')::BIGINT AS new_release_count,
  count(*) FILTER (WHERE release_category = 'catalogue')::BIGINT AS catalogue_count,
  max(loaded_at) AS last_seen_at
FROM track_facts GROUP BY artist_name, chart_market, artist_genre
