SELECT track_name, artist_name, track_genre, chart_market, price_tier, release_category, days_since_release
FROM track_facts
WHERE coalesce(regexp_matches(track_name, 'über|\(live\)', 'i'), false)
   OR coalesce(regexp_matches(artist_name, 'über|\(live\)', 'i'), false)
   OR coalesce(regexp_matches(track_genre, 'über|\(live\)', 'i'), false)
